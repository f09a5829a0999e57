WITH days AS (
    SELECT product, ${datetime}::DATE AS day, ${candle_of_candles} FROM stored_candles AS c GROUP BY 1, 2
), moves AS (
    SELECT *, ((close - open) / open) * 100 AS change_pct, if(close > open, 'gain', 'loss') AS direction
    FROM days WHERE close <> open
)
SELECT day, direction,
       (row_number() OVER (PARTITION BY day, direction ORDER BY abs(change_pct) DESC, product))::INTEGER AS place,
       product, change_pct
FROM moves
QUALIFY place <= 10
