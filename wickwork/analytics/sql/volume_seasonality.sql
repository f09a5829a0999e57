SELECT product, isodow(${datetime}) >= 6 AS weekend, hour(${datetime})::INTEGER AS hour_of_day,
       count(*) AS n_candles, avg(volume) AS mean_volume,
       avg(volume) / nullif(any_value(overall), 0) AS relative_volume,
       avg(${spread_pct}) AS mean_spread_pct
FROM (SELECT *, avg(volume) OVER (PARTITION BY product) AS overall FROM stored_candles)
GROUP BY 1, 2, 3
