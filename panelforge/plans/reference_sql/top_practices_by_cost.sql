-- include: lines
SELECT year, CAST(rank AS INTEGER) AS rank, practice_code, cost FROM (
    SELECT year, practice_code, cost,
        row_number() OVER (PARTITION BY year ORDER BY cost DESC NULLS LAST, practice_code) AS rank
    FROM (
        SELECT year, practice_code, sum(actual_cost) AS cost
        FROM lines
        WHERE year IS NOT NULL AND practice_code IS NOT NULL
        GROUP BY year, practice_code
    )
) WHERE rank <= 10
