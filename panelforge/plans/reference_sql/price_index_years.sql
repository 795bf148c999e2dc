WITH base AS (SELECT 1 AS one)
-- include: prices
SELECT year, period, deflator, to_2025 FROM prices
