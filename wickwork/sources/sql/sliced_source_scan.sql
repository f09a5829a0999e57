SELECT DISTINCT seq, product, ${finite_fields}
FROM raw_candles SEMI JOIN products USING (product)
WHERE candle[1] BETWEEN 1763337600 AND 1764028799 OR (candle[1] > 0 AND candle[1] < 253402300800) IS NOT TRUE
