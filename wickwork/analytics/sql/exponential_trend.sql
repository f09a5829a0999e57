WITH RECURSIVE numbered AS MATERIALIZED (${numbered_candles}), trend AS (
    SELECT product, number, timestamp, close AS ema_12, close AS ema_26, 0::DOUBLE AS signal
    FROM numbered WHERE number = 1
    UNION ALL
    SELECT product, number, timestamp, fast, slow, signal + (fast - slow - signal) * 2 / 10
    FROM (
        SELECT c.*, signal, ema_12 + (close - ema_12) * 2 / 13 AS fast, ema_26 + (close - ema_26) * 2 / 27 AS slow
        FROM trend JOIN numbered AS c ON c.product = trend.product AND c.number = trend.number + 1
    )
)
SELECT product, timestamp, ema_12, ema_26, ema_12 - ema_26 AS macd, signal FROM trend
