-- include: panel
, pts AS (
    SELECT epc_prop_c AS x, cost_per_1000head_real AS y FROM panel
    WHERE epc_prop_c IS NOT NULL AND cost_per_1000head_real IS NOT NULL
), st AS (
    SELECT min(x) AS xlo, (max(x) - min(x)) / 20 AS xw, min(y) AS ylo, (max(y) - min(y)) / 20 AS yw FROM pts
)
SELECT x_bin, y_bin, count(*) AS count FROM (
    SELECT CAST(CASE WHEN xw = 0 THEN 0 ELSE least(floor((x - xlo) / xw), 19) END AS INTEGER) AS x_bin,
        CAST(CASE WHEN yw = 0 THEN 0 ELSE least(floor((y - ylo) / yw), 19) END AS INTEGER) AS y_bin
    FROM pts, st
) GROUP BY x_bin, y_bin
