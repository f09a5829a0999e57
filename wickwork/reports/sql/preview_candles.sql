SELECT product, timestamp, ${datetime} AS datetime, open, high, low, close, volume, ${price_metrics}
FROM stored_candles
ORDER BY product, timestamp
LIMIT 10
