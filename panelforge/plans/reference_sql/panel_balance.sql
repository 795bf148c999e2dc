-- include: panel
SELECT years_present, count(*) AS units FROM (
    SELECT msoa_code,
        count(DISTINCT year) + CASE WHEN bool_or(year IS NULL) THEN 1 ELSE 0 END AS years_present
    FROM panel GROUP BY msoa_code
) GROUP BY years_present
