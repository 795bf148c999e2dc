-- include: panel
SELECT s.lsoa_code, s.year,
    CASE WHEN count(s.patients) = count(*) AND sum(s.patients) <> 0
         THEN sum(coalesce(p.prevalence, 0) * s.patients) / sum(s.patients) END AS smok_rate,
    CASE WHEN count(s.patients) = count(*) THEN sum(s.patients) END AS patients
FROM shares s
LEFT JOIN prev p
    ON regexp_replace(s.practice_code, '^\s+|\s+$', '', 'g')
       IS NOT DISTINCT FROM regexp_replace(p.practice_code, '^\s+|\s+$', '', 'g')
    AND s.year IS NOT DISTINCT FROM p.year
GROUP BY s.lsoa_code, s.year
