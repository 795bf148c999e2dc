SELECT year, lsoa_code, count(*) AS rows, count(DISTINCT practice_code) AS practices,
    sum(patients) AS patients
FROM registrations r
WHERE sex = 'ALL'
  AND NOT EXISTS (SELECT 1 FROM code_changes c WHERE c.geo_level = 'LSOA' AND c.old_code = r.lsoa_code)
GROUP BY year, lsoa_code
