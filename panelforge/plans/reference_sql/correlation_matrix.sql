-- include: panel
, complete AS (
    SELECT row_number() OVER () AS rid, * FROM panel
    WHERE cost_per_1000head_real IS NOT NULL AND epc_prop_c IS NOT NULL AND perc_pre_1919 IS NOT NULL AND msoa_smokprev IS NOT NULL AND perc_over_65 IS NOT NULL AND pm25 IS NOT NULL
), longv AS (
    SELECT rid, 'cost_per_1000head_real' AS var, cost_per_1000head_real AS val FROM complete
UNION ALL
    SELECT rid, 'epc_prop_c' AS var, epc_prop_c AS val FROM complete
UNION ALL
    SELECT rid, 'perc_pre_1919' AS var, perc_pre_1919 AS val FROM complete
UNION ALL
    SELECT rid, 'msoa_smokprev' AS var, msoa_smokprev AS val FROM complete
UNION ALL
    SELECT rid, 'perc_over_65' AS var, perc_over_65 AS val FROM complete
UNION ALL
    SELECT rid, 'pm25' AS var, pm25 AS val FROM complete
)
SELECT a.var AS var_a, b.var AS var_b,
    round_even(CASE WHEN stddev_samp(a.val) * stddev_samp(b.val) > 0
        THEN covar_samp(a.val, b.val) / (stddev_samp(a.val) * stddev_samp(b.val)) END, 3) AS value
FROM longv a JOIN longv b ON a.rid = b.rid
GROUP BY a.var, b.var
