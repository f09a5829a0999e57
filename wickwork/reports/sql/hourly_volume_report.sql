SELECT product, ${datetime} AS datetime, volume FROM stored_candles
