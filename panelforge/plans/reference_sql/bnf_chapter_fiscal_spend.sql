-- include: lines
SELECT substr(bnf_code, 1, 4) AS section, year, count(*) AS lines,
    sum(actual_cost) AS cost, sum(items) AS items, sum(quantity) AS quantity
FROM lines
GROUP BY section, year
