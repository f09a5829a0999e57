WITH delays AS (
    SELECT product, min(waited) FILTER (waited >= 0) / 1000000 AS delay
    FROM (SELECT *, epoch_us(fetched_at) - (timestamp + 3600) * 1000000 AS waited FROM (${valid_feed}))
    GROUP BY product, timestamp
)
SELECT product, count(*) AS n_candles, count(*) - count(delay) AS n_unfinished,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) * 50 + 99) // 100] AS median_delay,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) * 95 + 99) // 100] AS p95_delay,
       max(delay) AS max_delay
FROM delays
GROUP BY product
