WITH averaged AS (
    SELECT product, timestamp, number, close,
           avg(close) OVER (PARTITION BY product ORDER BY timestamp ROWS 11 PRECEDING) AS fast,
           avg(close) OVER (PARTITION BY product ORDER BY timestamp ROWS 47 PRECEDING) AS slow
    FROM (${numbered_candles})
), directed AS (
    SELECT *, CASE WHEN fast > slow * (1 + 1e-9) THEN 'up' WHEN fast < slow * (1 - 1e-9) THEN 'down' END AS direction
    FROM averaged
)
SELECT product, timestamp, direction, close, fast, slow
FROM directed
WHERE number >= 48 AND direction IS NOT NULL
QUALIFY direction <> lag(direction) OVER (PARTITION BY product ORDER BY timestamp)
