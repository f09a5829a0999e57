SELECT t.product, hour_start AS timestamp, count(*) AS n_trades, sum(quantity) AS trade_volume,
       volume AS candle_volume,
       sum((price NOT BETWEEN low AND high)::INTEGER)::BIGINT AS n_outside,
       sum(quantity) / nullif(volume, 0) AS coverage
FROM (${counted_trades}) AS t
LEFT JOIN stored_candles AS c ON c.product = t.product AND c.timestamp = hour_start
GROUP BY t.product, hour_start, volume
