SELECT *, row_number() OVER (PARTITION BY product ORDER BY timestamp) AS number FROM stored_candles
