-- include: lines
SELECT month, count(*) AS lines,
    count(*) FILTER (WHERE date_diff('day', month, CAST(loaded_at AS DATE)) > 90) AS late_lines,
    CAST(max(date_diff('day', month, CAST(loaded_at AS DATE))) AS INTEGER) AS max_lag_days
FROM lines
WHERE month IS NOT NULL
GROUP BY month
