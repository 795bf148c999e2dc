-- include: panel
SELECT lsoa_code, year, smok_rate, patients FROM lsoa_smoking
