-- include: lines
SELECT ccg_code, year, count(DISTINCT practice_code) AS practices,
    sum(actual_cost) AS cost, sum(items) AS items, sum(quantity) AS quantity
FROM lines
GROUP BY ccg_code, year
