-- include: panel
SELECT a.oa21cd, a.lsoa21cd, a.msoa21cd, h.msoa21cd AS modal_msoa21cd, a.ladcd, h.ladcd AS modal_ladcd
FROM area_lookup a JOIN hier h ON a.lsoa21cd = h.lsoa21cd
WHERE a.msoa21cd IS DISTINCT FROM h.msoa21cd OR a.ladcd IS DISTINCT FROM h.ladcd
