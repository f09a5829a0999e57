WITH histories AS (
    SELECT product, count(*) AS n_before, min(timestamp) // 3600 AS first_hour, max(timestamp) // 3600 AS last_hour
    FROM stored_candles GROUP BY product
), holes AS (
    SELECT product, unnest(range(first_hour, last_hour)) * 3600 AS timestamp FROM histories
    EXCEPT
    SELECT product, timestamp // 3600 * 3600 FROM stored_candles
)
SELECT product,
       count(timestamp) AS holes_before,
       count(seq) AS repaired,
       count(timestamp) - count(seq) AS holes_after,
       n_before + count(seq) AS n_candles
FROM histories
LEFT JOIN (SELECT * FROM holes LEFT JOIN (${feed_winners}) USING (product, timestamp)) USING (product)
GROUP BY product, n_before
