WITH RECURSIVE links AS (
    SELECT DISTINCT geo_level, old_code AS cur, new_code AS nxt
    FROM code_changes WHERE old_code <> new_code
), paths(geo_level, origin, cur) AS (
    SELECT DISTINCT geo_level, old_code, old_code FROM code_changes
    UNION
    SELECT p.geo_level, p.origin, l.nxt
    FROM paths p JOIN links l ON p.geo_level = l.geo_level AND p.cur = l.cur
)
SELECT DISTINCT geo_level, origin AS old_code, cur AS final_code
FROM paths p
WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.geo_level = p.geo_level AND l.cur = p.cur)
