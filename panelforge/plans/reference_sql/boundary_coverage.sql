WITH lk AS (SELECT DISTINCT msoa21cd FROM area_lookup),
bd AS (SELECT DISTINCT msoa21cd FROM boundaries)
SELECT msoa21cd, 'no_boundary' AS issue FROM lk WHERE contains(msoa21cd, 'E') AND msoa21cd NOT IN (SELECT msoa21cd FROM bd)
UNION ALL
SELECT msoa21cd, 'not_in_lookup' AS issue FROM bd WHERE msoa21cd NOT IN (SELECT msoa21cd FROM lk)
