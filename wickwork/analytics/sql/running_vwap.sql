SELECT trade_id, product, traded_at, price,
       sum(quantity) OVER today AS day_volume,
       sum(price * quantity) OVER today / sum(quantity) OVER today AS vwap
FROM (${counted_trades})
WINDOW today AS (PARTITION BY product, traded_at::DATE ORDER BY traded_at, trade_id)
