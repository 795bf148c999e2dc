-- include: totals
, pats AS (
    SELECT regexp_replace(practice_code, '^\s+|\s+$', '', 'g') AS practice_code, year, sum(patients) AS patients
    FROM registrations WHERE sex = 'ALL'
    GROUP BY 1, 2
)
SELECT t.practice_code, t.year, t.cost, p.patients,
    CASE WHEN p.patients <> 0 THEN t.cost / p.patients END AS cost_per_patient
FROM totals t
LEFT JOIN pats p ON t.practice_code = p.practice_code AND t.year = p.year
WHERE t.year BETWEEN 2022 AND 2025 AND t.practice_code IS NOT NULL
