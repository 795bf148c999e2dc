-- include: lines
SELECT line_id, reason FROM (
    SELECT line_id,
        CASE WHEN practice_code IS NULL OR length(practice_code) <> 6 THEN 'no_practice'
             WHEN month IS NULL THEN 'no_month'
             WHEN month < DATE '2021-04-01' OR month > DATE '2025-03-01' THEN 'out_of_span'
             WHEN actual_cost IS NULL OR items IS NULL THEN 'missing_measure'
        END AS reason
    FROM lines
) WHERE reason IS NOT NULL
