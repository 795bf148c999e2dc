-- include: panel
SELECT msoa21cd, ladcd FROM auth
