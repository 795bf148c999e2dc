-- include: panel
SELECT msoa_code, year, smokprev FROM msoa_smoking
