SELECT request_id, asked.product, count(c.timestamp) AS n_candles, ${candle_of_candles}
FROM (${requested_ranges}) AS asked
LEFT JOIN stored_candles AS c ON c.product = asked.product AND c.timestamp BETWEEN first_second AND last_second
WHERE first_second IS NOT NULL AND last_second IS NOT NULL
GROUP BY request_id, asked.product
