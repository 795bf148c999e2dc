-- include: panel
SELECT mean, variance,
    CASE WHEN mean <> 0 THEN variance / mean END AS var_to_mean,
    CASE WHEN variance <> 0 THEN mean / variance END AS mean_to_var
FROM (
    SELECT CASE WHEN count(cost_per_1000head_real) = count(*) THEN avg(cost_per_1000head_real) END AS mean,
        CASE WHEN count(cost_per_1000head_real) = count(*) THEN var_samp(cost_per_1000head_real) END AS variance
    FROM panel
)
