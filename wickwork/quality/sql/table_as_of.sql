WITH known AS (
    SELECT *
    FROM generate_series(TIMESTAMP '2025-11-18', TIMESTAMP '2025-11-25', INTERVAL 1 DAY) AS days (as_of)
    JOIN (${valid_feed}) ON fetched_at < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, product, timestamp ORDER BY seq DESC) = 1
)
SELECT as_of, product, count(*) AS n_candles, sum(volume) AS total_volume,
       max(timestamp) AS last_timestamp, arg_max(close, timestamp) AS last_close
FROM known
GROUP BY ALL
