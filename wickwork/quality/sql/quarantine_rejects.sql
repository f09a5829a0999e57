SELECT seq, product, fetched_at, reason, count(*) AS copies
FROM (SELECT *, ${reject_reason} AS reason FROM raw_candles)
WHERE reason IS NOT NULL
GROUP BY ALL
