candle[1] AS ts, candle[2] AS low, candle[3] AS high,
candle[4] AS open, candle[5] AS close, candle[6] AS volume,
TRY_CAST(trunc(candle[1]) AS BIGINT) AS timestamp
