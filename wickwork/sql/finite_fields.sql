len(candle)::INTEGER AS n_fields,
if(isfinite(candle[1]), candle[1], NULL) AS ts,
if(isfinite(candle[2]), candle[2], NULL) AS low,
if(isfinite(candle[3]), candle[3], NULL) AS high,
if(isfinite(candle[4]), candle[4], NULL) AS open,
if(isfinite(candle[5]), candle[5], NULL) AS close,
if(isfinite(candle[6]), candle[6], NULL) AS volume
