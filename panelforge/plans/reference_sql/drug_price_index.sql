-- include: lines
, bought AS (
    SELECT bnf_code, year, sum(actual_cost) AS c, sum(quantity) AS q FROM lines
    WHERE actual_cost IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL HAVING sum(actual_cost) > 0 AND sum(quantity) > 0
), links AS (
    SELECT b.year, count(*) AS codes, sum(b.c / b.q * a.q) / sum(a.c) AS laspeyres, sum(b.c) / sum(a.c / a.q * b.q) AS paasche
    FROM bought b JOIN bought a ON a.bnf_code = b.bnf_code AND a.year = b.year - 1
    GROUP BY b.year
)
-- include: prices
, years AS (
    SELECT unnest([2022, 2023, 2024, 2025]) AS year
), fisher AS (
    SELECT y.year, l.codes, laspeyres, paasche, sqrt(laspeyres * paasche) AS fisher FROM years y LEFT JOIN links l USING (year)
)
SELECT f.year, CASE WHEN f.year > 2022 THEN coalesce(f.codes, 0) END AS codes, f.laspeyres, f.paasche, f.fisher,
    CASE f.year WHEN 2025 THEN 1.0
        ELSE (SELECT CASE WHEN count(g.fisher) = count(*) THEN product(1 / g.fisher) END FROM fisher g WHERE g.year > f.year) END AS drug_level,
    p.deflator / (SELECT deflator FROM prices WHERE year = 2025) AS general_level
FROM fisher f LEFT JOIN prices p USING (year)
