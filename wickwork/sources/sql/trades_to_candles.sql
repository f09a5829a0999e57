WITH bucketed AS (
    SELECT *, epoch(time_bucket(to_seconds(granularity), traded_at))::BIGINT AS timestamp
    FROM (SELECT *, unnest([60, 900, 3600]) AS granularity FROM (${counted_trades}))
)
SELECT granularity, product, timestamp, ${candle_of_trades} FROM bucketed GROUP BY ALL
