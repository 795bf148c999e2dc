-- include: totals
SELECT practice_code, year, cost, items, quantity FROM totals
