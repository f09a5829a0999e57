WITH leaders AS (
    SELECT product FROM stored_candles JOIN products USING (product)
    WHERE quote_asset = 'USD'
    GROUP BY product ORDER BY sum(volume * close) DESC, product LIMIT 50
), moves AS (
    SELECT product, timestamp, (close - open) / open AS r FROM stored_candles JOIN leaders USING (product)
), fits AS (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS n,
           if(count(*) >= 24 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
    FROM moves AS a JOIN moves AS b USING (timestamp)
    GROUP BY 1, 2
)
SELECT product_a, product_b, coalesce(n, 0) AS n_shared, correlation
FROM leaders AS a (product_a)
JOIN leaders AS b (product_b) ON product_a < product_b
LEFT JOIN fits USING (product_a, product_b)
