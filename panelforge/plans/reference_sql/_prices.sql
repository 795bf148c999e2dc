, pidx AS (
    SELECT CAST(2019 + row_number() OVER () AS INTEGER) AS year, period, deflator
    FROM price_index
), prices AS (
    SELECT year, period, deflator,
        (SELECT deflator FROM pidx WHERE year = 2025) / deflator AS to_2025
    FROM pidx
)
