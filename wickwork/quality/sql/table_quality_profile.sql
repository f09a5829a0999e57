SELECT product, count(base_asset) > 0 AS listed, count(timestamp) AS n_candles,
       count(*) FILTER (timestamp % 3600 <> 0) AS n_off_hour,
       count(*) FILTER (open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high) AS n_outside_range,
       count(*) FILTER (high = low) AS n_flat,
       count(*) FILTER (volume = 0) AS n_zero_volume,
       count(*) FILTER ((high + low + open + close) / 4 < 0.005) AS n_rounded_away,
       count(DISTINCT timestamp // 3600) / (max(timestamp) // 3600 - min(timestamp) // 3600 + 1) AS completeness,
       (SELECT max(timestamp) FROM stored_candles) - max(timestamp) AS seconds_behind
FROM stored_candles FULL JOIN products USING (product)
GROUP BY product
