-- include: panel
SELECT 0.01 AS threshold, count(*) AS n, avg(CASE WHEN epc_prop_c < 0.01 THEN 1.0 ELSE 0.0 END) AS share
FROM panel WHERE epc_prop_c IS NOT NULL
