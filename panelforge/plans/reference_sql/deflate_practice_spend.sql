-- include: totals
-- include: prices
SELECT t.practice_code, t.year, t.cost, t.cost * p.to_2025 AS cost_real
FROM totals t JOIN prices p ON t.year = p.year
WHERE t.year BETWEEN 2022 AND 2025
