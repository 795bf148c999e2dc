-- include: panel
SELECT msoa_code, year, epc_prop_c FROM epc
