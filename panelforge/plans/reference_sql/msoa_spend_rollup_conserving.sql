-- include: panel
, dl AS (SELECT DISTINCT old_code, new_code FROM links)
, fan AS (SELECT old_code, count(*) AS n FROM dl GROUP BY old_code)
, cnew AS (
    SELECT l.new_code, a.year,
        CASE WHEN count(a.items) = count(*) THEN sum(a.items / f.n) END AS items,
        CASE WHEN count(a.quantity) = count(*) THEN sum(a.quantity / f.n) END AS quantity,
        CASE WHEN count(a.cost) = count(*) THEN sum(a.cost / f.n) END AS cost
    FROM lsoa_spend a JOIN dl l ON a.lsoa_code = l.old_code JOIN fan f ON l.old_code = f.old_code
    GROUP BY l.new_code, a.year
)
SELECT h.msoa21cd AS msoa_code, s.year,
    CASE WHEN count(s.items) = count(*) THEN sum(s.items) END AS msoa_items,
    CASE WHEN count(s.quantity) = count(*) THEN sum(s.quantity) END AS msoa_quantity,
    CASE WHEN count(s.cost) = count(*) THEN sum(s.cost) END AS msoa_cost
FROM cnew s LEFT JOIN hier h ON s.new_code IS NOT DISTINCT FROM h.lsoa21cd
WHERE contains(h.msoa21cd, 'E') AND s.year BETWEEN 2022 AND 2025
GROUP BY h.msoa21cd, s.year
