WITH marked AS (
    SELECT *, epoch_us(traded_at) - lag(epoch_us(traded_at)) OVER in_time > 300000000 AS after_silence
    FROM (${counted_trades})
    WINDOW in_time AS (PARTITION BY product ORDER BY traded_at, trade_id)
), numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY product ORDER BY traded_at, trade_id) AS burst
    FROM marked
)
SELECT product, min(traded_at) AS first_trade, max(traded_at) AS last_trade, count(*) AS n_trades,
       sum(quantity) AS volume, min(price) AS low, max(price) AS high
FROM numbered
GROUP BY product, burst
