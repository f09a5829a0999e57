SELECT product, ${datetime}::DATE AS day, count(*) AS n_candles,
       avg(${spread_pct}) AS mean_spread_pct,
       max(${spread_pct}) AS max_spread_pct,
       sqrt(sum(ln(close / open) ** 2)) AS realized_volatility,
       sqrt(sum(ln(high / low) ** 2 / (4 * ln(2)))) AS range_volatility
FROM stored_candles
GROUP BY 1, 2
