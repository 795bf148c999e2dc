WITH lines AS (
    SELECT DISTINCT ON (line_id)
        line_id,
        regexp_replace(practice_code, '^\s+|\s+$', '', 'g') AS practice_code,
        regexp_replace(practice_name, '^\s+|\s+$', '', 'g') AS practice_name,
        ccg_code, bnf_code, month,
        CAST(CASE WHEN month >= DATE '2021-04-01' AND month < DATE '2025-04-01'
                  THEN year(month + INTERVAL 9 MONTH) END AS INTEGER) AS year,
        actual_cost, items, quantity, setting, loaded_at
    FROM spend_lines
)
