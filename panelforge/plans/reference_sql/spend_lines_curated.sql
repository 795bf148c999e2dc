-- include: lines
SELECT line_id, practice_code, practice_name, ccg_code, bnf_code, month, year,
    actual_cost, items, quantity, setting, loaded_at
FROM lines
