WITH finished AS (
    SELECT * FROM (${valid_feed})
    WHERE epoch_us(fetched_at) >= (timestamp + 3600) * 1000000
    QUALIFY row_number() OVER (PARTITION BY product, ts ORDER BY seq) = 1
)
SELECT trade_id, t.product, price, seq, low, high
FROM (${counted_trades}) AS t JOIN finished AS c ON c.product = t.product AND c.ts = t.hour_start
WHERE price NOT BETWEEN low AND high
