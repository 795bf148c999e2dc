-- include: panel
SELECT msoa_code, year, msoa_items, msoa_quantity, msoa_cost FROM msoa_spend
