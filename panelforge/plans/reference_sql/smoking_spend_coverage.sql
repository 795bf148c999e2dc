-- include: lines
, spend AS (
    SELECT DISTINCT year, practice_code FROM lines
    WHERE year IS NOT NULL AND practice_code IS NOT NULL
), reg AS (
    SELECT DISTINCT year, regexp_replace(practice_code, '^\s+|\s+$', '', 'g') AS practice_code
    FROM smoking_register
)
SELECT year, practice_code, 'register_only' AS side FROM (SELECT * FROM reg EXCEPT SELECT * FROM spend)
UNION ALL
SELECT year, practice_code, 'spending_only' AS side FROM (SELECT * FROM spend EXCEPT SELECT * FROM reg)
