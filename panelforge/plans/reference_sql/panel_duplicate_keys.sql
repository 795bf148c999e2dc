-- include: panel
SELECT msoa_code, year, count(*) AS rows FROM panel GROUP BY msoa_code, year HAVING count(*) > 1
