WITH trailing_day AS (
    SELECT product, timestamp, count(*) OVER w AS n_candles,
           avg(close) OVER w AS mean_close,
           stddev_samp(close) OVER w * (min(close) OVER w < max(close) OVER w)::INTEGER AS sd_close,
           max(high) OVER w AS high_24h, min(low) OVER w AS low_24h, sum(volume) OVER w AS volume_24h
    FROM stored_candles
    WINDOW w AS (PARTITION BY product ORDER BY timestamp RANGE 86399 PRECEDING)
)
SELECT product, timestamp, n_candles, mean_close, sd_close,
       mean_close + 2 * sd_close AS upper_band, mean_close - 2 * sd_close AS lower_band,
       high_24h, low_24h, volume_24h
FROM trailing_day
