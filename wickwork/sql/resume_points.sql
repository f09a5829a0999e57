SELECT product, max(timestamp) + 1 AS resume_point FROM stored_candles GROUP BY product
