WITH recent AS (
    SELECT * FROM (${feed_winners}) QUALIFY timestamp > max(timestamp) OVER (PARTITION BY product) - 86400
)
SELECT product, last_timestamp, close AS last_close, high AS high_24h, low AS low_24h, volume AS volume_24h,
       ((close - open) / open) * 100 AS change_24h_pct
FROM (SELECT product, max(timestamp) AS last_timestamp, ${candle_of_candles} FROM recent AS c GROUP BY product)
