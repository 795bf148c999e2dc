-- include: panel
SELECT la_code, year, CASE WHEN count(pm25) = count(*) THEN avg(pm25) END AS pm25
FROM pm GROUP BY la_code, year
