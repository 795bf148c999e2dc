-- include: panel
SELECT year, practice_code, lsoa_code, patients, share FROM shares
