-- include: panel
SELECT measure, count(v) AS areas, count(*) FILTER (WHERE v IS NULL) AS nulls, min(v) AS min,
    quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, avg(v) AS mean, quantile_cont(v, 0.75) AS q3,
    max(v) AS max, avg(CASE WHEN measure = 'sd' AND v IS NOT NULL THEN (v < 0.01)::INT END) AS share_below
FROM (
    SELECT unnest(['sd', 'range']) AS measure,
        unnest([stddev_samp(epc_prop_c), max(epc_prop_c) - min(epc_prop_c)]) AS v
    FROM panel WHERE msoa_code IS DISTINCT FROM 'E02005646' GROUP BY msoa_code
) GROUP BY measure
