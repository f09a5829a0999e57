SELECT product, hour_start AS timestamp, ${candle_of_trades}
FROM (${counted_trades})
WHERE received_at <= date_trunc('hour', traded_at) + INTERVAL 2 HOUR
GROUP BY ALL
