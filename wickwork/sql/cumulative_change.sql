(sum((${price_change_pct})::DECIMAL(38, 4)) OVER (PARTITION BY product ORDER BY timestamp))::DOUBLE
