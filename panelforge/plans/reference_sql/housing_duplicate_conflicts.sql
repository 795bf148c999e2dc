SELECT year, geography, ecode, band, count(*) AS rows,
    count(DISTINCT (bp_pre_1900, bp_1900_1918, all_properties)) AS variants
FROM housing_age
GROUP BY year, geography, ecode, band
HAVING count(*) > 1
