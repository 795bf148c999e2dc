-- include: lines
SELECT month, count(DISTINCT practice_code) AS practices
FROM lines
WHERE month IS NOT NULL AND practice_code IS NOT NULL
GROUP BY month
