-- include: panel
SELECT lsoa_code, year, items, quantity, cost FROM lsoa_spend
