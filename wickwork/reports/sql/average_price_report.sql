SELECT product, ${datetime} AS datetime, ${avg_price} AS avg_price FROM stored_candles
