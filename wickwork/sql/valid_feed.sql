SELECT seq, product, fetched_at, ${raw_fields}
FROM raw_candles
WHERE ${reject_reason} IS NULL
