-- include: panel
SELECT msoa_code, count(epc_prop_c) AS n, avg(epc_prop_c) AS mean,
    stddev_samp(epc_prop_c) AS sd, max(epc_prop_c) - min(epc_prop_c) AS range
FROM panel GROUP BY msoa_code
