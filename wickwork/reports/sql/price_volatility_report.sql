SELECT product, ${datetime} AS datetime, high, low,
       high - low AS spread, (high + low) / 2 AS mid_price, ${spread_pct} AS spread_pct
FROM stored_candles
