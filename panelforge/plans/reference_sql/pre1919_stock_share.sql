-- include: panel
SELECT msoa_code, year, pre1919_share FROM pre1919
