WITH present AS (
    SELECT DISTINCT practice_code, year FROM registrations WHERE year BETWEEN 2022 AND 2025
), grid AS (
    SELECT p.practice_code, CAST(y.year AS INTEGER) AS year
    FROM (SELECT DISTINCT practice_code FROM present) p, (SELECT unnest(range(2022, 2026)) AS year) y
)
SELECT practice_code, year FROM grid
EXCEPT
SELECT practice_code, year FROM present
