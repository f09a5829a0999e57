WITH windowed AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
           ${reject_reason} AS reason, ${raw_fields}
    FROM raw_candles
)
SELECT window_start, count(*) AS fetched, count(reason) AS rejected, count(reason) / count(*) AS reject_share,
       max(timestamp) FILTER (reason IS NULL) AS newest_timestamp
FROM windowed
GROUP BY window_start
