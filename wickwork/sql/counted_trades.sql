SELECT DISTINCT *, epoch(date_trunc('hour', traded_at))::BIGINT AS hour_start
FROM trades
WHERE traded_at IS NOT NULL AND isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity > 0
