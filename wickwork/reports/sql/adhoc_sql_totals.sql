SELECT product, count(*) AS n_candles, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       strftime(make_timestamp((max(timestamp) + 1) * 1000000), '%Y-%m-%dT%H:%M:%S+00:00') AS resume_from
FROM stored_candles
GROUP BY product
