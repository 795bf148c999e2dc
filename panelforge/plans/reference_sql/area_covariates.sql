-- include: panel
SELECT msoa_code, la_code, year, msoa_name, epc_prop_c, pre1919_share, total_pop, perc_over_65, pm25 FROM cov
