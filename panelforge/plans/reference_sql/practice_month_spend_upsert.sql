-- include: lines
SELECT practice_code, month, bnf_code, count(*) AS lines,
    sum(actual_cost) AS cost, sum(items) AS items, sum(quantity) AS quantity
FROM lines
GROUP BY practice_code, month, bnf_code
