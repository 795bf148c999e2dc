-- include: panel
, stages AS (
    SELECT year, 1 AS stage, actual_cost AS cost, items FROM lines
    UNION ALL SELECT year, 2, cost, items FROM totals
    UNION ALL SELECT year, 3, cost, items FROM lsoa_spend
    UNION ALL SELECT year, 4, cost, items FROM spend_new
    UNION ALL SELECT year, 5, msoa_cost, msoa_items FROM msoa_spend
    UNION ALL SELECT year, 6, msoa_cost, msoa_items FROM panel
), names AS (
    SELECT unnest(['lines', 'practices', 'old_areas', 'new_areas', 'middle_areas', 'panel']) AS name, unnest([1, 2, 3, 4, 5, 6]) AS stage
)
SELECT y.year, n.stage, n.name, coalesce(sum(s.cost), 0.0) AS cost, coalesce(sum(s.items), 0.0) AS items
FROM (SELECT unnest([2022, 2023, 2024, 2025]) AS year) y CROSS JOIN names n
LEFT JOIN stages s ON s.year = y.year AND s.stage = n.stage
GROUP BY ALL
