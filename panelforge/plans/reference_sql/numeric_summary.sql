-- include: panel
SELECT min(epc_prop_c) AS min, quantile_cont(epc_prop_c, 0.25) AS q1, quantile_cont(epc_prop_c, 0.5) AS median,
    avg(epc_prop_c) AS mean, quantile_cont(epc_prop_c, 0.75) AS q3, max(epc_prop_c) AS max,
    count(*) FILTER (WHERE epc_prop_c IS NULL) AS nulls
FROM panel
