-- include: panel
SELECT 'msoa_code' AS column_name, count(*) FILTER (WHERE msoa_code IS NULL) AS nulls FROM panel
UNION ALL
SELECT 'la_code' AS column_name, count(*) FILTER (WHERE la_code IS NULL) AS nulls FROM panel
UNION ALL
SELECT 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS nulls FROM panel
UNION ALL
SELECT 'msoa_name' AS column_name, count(*) FILTER (WHERE msoa_name IS NULL) AS nulls FROM panel
UNION ALL
SELECT 'epc_prop_c' AS column_name, count(*) FILTER (WHERE epc_prop_c IS NULL OR isnan(epc_prop_c)) AS nulls FROM panel
UNION ALL
SELECT 'perc_pre_1919' AS column_name, count(*) FILTER (WHERE perc_pre_1919 IS NULL OR isnan(perc_pre_1919)) AS nulls FROM panel
UNION ALL
SELECT 'perc_over_65' AS column_name, count(*) FILTER (WHERE perc_over_65 IS NULL OR isnan(perc_over_65)) AS nulls FROM panel
UNION ALL
SELECT 'total_pop' AS column_name, count(*) FILTER (WHERE total_pop IS NULL OR isnan(total_pop)) AS nulls FROM panel
UNION ALL
SELECT 'pm25' AS column_name, count(*) FILTER (WHERE pm25 IS NULL OR isnan(pm25)) AS nulls FROM panel
UNION ALL
SELECT 'msoa_smokprev' AS column_name, count(*) FILTER (WHERE msoa_smokprev IS NULL OR isnan(msoa_smokprev)) AS nulls FROM panel
UNION ALL
SELECT 'msoa_items' AS column_name, count(*) FILTER (WHERE msoa_items IS NULL OR isnan(msoa_items)) AS nulls FROM panel
UNION ALL
SELECT 'msoa_quantity' AS column_name, count(*) FILTER (WHERE msoa_quantity IS NULL OR isnan(msoa_quantity)) AS nulls FROM panel
UNION ALL
SELECT 'msoa_cost' AS column_name, count(*) FILTER (WHERE msoa_cost IS NULL OR isnan(msoa_cost)) AS nulls FROM panel
UNION ALL
SELECT 'cost_per_1000head' AS column_name, count(*) FILTER (WHERE cost_per_1000head IS NULL OR isnan(cost_per_1000head)) AS nulls FROM panel
UNION ALL
SELECT 'items_per_1000head' AS column_name, count(*) FILTER (WHERE items_per_1000head IS NULL OR isnan(items_per_1000head)) AS nulls FROM panel
UNION ALL
SELECT 'quant_per_1000head' AS column_name, count(*) FILTER (WHERE quant_per_1000head IS NULL OR isnan(quant_per_1000head)) AS nulls FROM panel
UNION ALL
SELECT 'deflator' AS column_name, count(*) FILTER (WHERE deflator IS NULL OR isnan(deflator)) AS nulls FROM panel
UNION ALL
SELECT 'msoa_cost_real' AS column_name, count(*) FILTER (WHERE msoa_cost_real IS NULL OR isnan(msoa_cost_real)) AS nulls FROM panel
UNION ALL
SELECT 'cost_per_1000head_real' AS column_name, count(*) FILTER (WHERE cost_per_1000head_real IS NULL OR isnan(cost_per_1000head_real)) AS nulls FROM panel
