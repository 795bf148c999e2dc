-- include: totals
SELECT t.practice_code, t.year, t.cost, t.items, t.quantity
FROM totals t
WHERE t.year BETWEEN 2022 AND 2025 AND t.practice_code IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM registrations r
    WHERE regexp_replace(r.practice_code, '^\s+|\s+$', '', 'g') = t.practice_code AND r.year = t.year
  )
