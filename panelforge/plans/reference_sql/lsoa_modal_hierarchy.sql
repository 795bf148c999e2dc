-- include: panel
SELECT lsoa21cd, msoa21cd, ladcd FROM hier
