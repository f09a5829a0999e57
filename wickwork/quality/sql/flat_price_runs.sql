WITH flat AS (
    SELECT *, number - row_number() OVER (PARTITION BY product, close ORDER BY timestamp) AS run
    FROM (${numbered_candles})
    WHERE open = close AND high = close AND low = close
)
SELECT product, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       count(*) AS n_candles, close AS price, sum(volume) AS volume
FROM flat
GROUP BY product, close, run
HAVING count(*) >= 3
