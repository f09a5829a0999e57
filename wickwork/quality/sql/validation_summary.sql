SELECT product, count(seq) AS fetched, count(seq) - count(reason) AS kept, count(reason) AS skipped,
       count(*) FILTER (reason = 'malformed') AS malformed,
       count(*) FILTER (reason = 'bad_arity') AS bad_arity,
       count(*) FILTER (reason = 'bad_timestamp') AS bad_timestamp,
       count(*) FILTER (reason = 'bad_price') AS bad_price,
       count(*) FILTER (reason = 'bad_volume') AS bad_volume,
       count(*) FILTER (reason = 'bad_range') AS bad_range
FROM (SELECT *, ${reject_reason} AS reason FROM raw_candles) FULL JOIN products USING (product)
GROUP BY product
