SELECT product, timestamp, ts, open, high, low, close, volume
FROM batch
UNION ALL
SELECT product, timestamp, timestamp::DOUBLE, open, high, low, close, volume
FROM stored_candles ANTI JOIN batch USING (product, timestamp)
