SELECT msoa_code, year, msoa_name, total AS total_pop, perc_over_65 FROM population
