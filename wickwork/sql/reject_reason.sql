CASE
    WHEN candle IS NULL THEN 'malformed'
    WHEN len(candle) <> 6 THEN 'bad_arity'
    WHEN len(list_filter(candle, lambda value: isfinite(value))) <> 6 THEN 'malformed'
    WHEN candle[1] <= 0 OR candle[1] >= 253402300800 THEN 'bad_timestamp'
    WHEN list_min(candle[2:5]) <= 0 THEN 'bad_price'
    WHEN candle[6] < 0 THEN 'bad_volume'
    WHEN candle[3] < candle[2] THEN 'bad_range'
END
