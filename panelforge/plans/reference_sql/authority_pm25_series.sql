-- include: panel
SELECT year, la_code, pm25 FROM pm
