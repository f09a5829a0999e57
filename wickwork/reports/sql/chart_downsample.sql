WITH bucketed AS (
    SELECT *,
           (timestamp - min(timestamp) OVER history) * 50
               // (max(timestamp) OVER history - min(timestamp) OVER history + 1) AS bucket
    FROM stored_candles
    WINDOW history AS (PARTITION BY product)
)
SELECT product, ${datetime} AS datetime, bucket::INTEGER AS bucket, volume
FROM bucketed
QUALIFY 1 IN (
    row_number() OVER (PARTITION BY product, bucket ORDER BY timestamp),
    row_number() OVER (PARTITION BY product, bucket ORDER BY timestamp DESC),
    row_number() OVER (PARTITION BY product, bucket ORDER BY volume, timestamp),
    row_number() OVER (PARTITION BY product, bucket ORDER BY volume DESC, timestamp)
)
