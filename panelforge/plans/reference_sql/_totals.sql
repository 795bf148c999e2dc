-- include: lines
, totals AS (
    SELECT practice_code, year,
        CASE WHEN count(actual_cost) = count(*) THEN sum(actual_cost) END AS cost,
        CASE WHEN count(items) = count(*) THEN sum(items) END AS items,
        CASE WHEN count(quantity) = count(*) THEN sum(quantity) END AS quantity
    FROM lines
    GROUP BY practice_code, year
)
