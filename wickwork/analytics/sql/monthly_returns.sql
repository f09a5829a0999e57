SELECT product, date_trunc('month', ${datetime})::DATE AS month, count(*) AS n_candles,
       sum((${price_change_pct})::DECIMAL(38, 4))::DOUBLE AS summed_change,
       product(close / open) AS growth,
       ((arg_max(close, timestamp) - arg_min(open, timestamp)) / arg_min(open, timestamp)) * 100 AS return_pct
FROM stored_candles
GROUP BY 1, 2
