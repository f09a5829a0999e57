WITH history AS (
    SELECT *, list_sort(list(volume) OVER earlier) AS volumes
    FROM stored_candles
    WINDOW earlier AS (PARTITION BY product ORDER BY timestamp ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT product, timestamp, volume, (volumes[12] + volumes[13]) / 2 AS baseline, volume / baseline AS ratio
FROM history
WHERE len(volumes) = 24 AND baseline > 0 AND volume > 5 * baseline
