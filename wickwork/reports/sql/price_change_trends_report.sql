SELECT product, ${datetime} AS datetime,
       ${price_change_pct} AS price_change_pct, ${cumulative_change} AS cumulative_change
FROM stored_candles
