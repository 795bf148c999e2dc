-- include: panel
, vals AS (
    SELECT 'raw' AS transform, year, cost_per_1000head_real AS v FROM panel WHERE cost_per_1000head_real IS NOT NULL
    UNION ALL
    SELECT 'log' AS transform, year, ln(cost_per_1000head_real) AS v FROM panel WHERE cost_per_1000head_real > 0
), st AS (
    SELECT transform, min(v) AS lo, (max(v) - min(v)) / 59 AS w FROM vals GROUP BY transform
), binned AS (
    SELECT v.transform, v.year,
        CAST(least(greatest(CASE WHEN s.w > 0 THEN ceil((v.v - s.lo) / s.w - 0.5) ELSE 0 END, 0), 59) AS INTEGER) AS bin,
        s.lo, s.w
    FROM vals v JOIN st s USING (transform)
)
SELECT transform, year, bin, lo + bin * w AS bin_centre, count(*) AS count
FROM binned GROUP BY transform, year, bin, lo, w
