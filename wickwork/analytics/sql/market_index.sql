WITH hours AS (
    SELECT quote_asset, c.timestamp, count(*) AS n_members,
           count(*) FILTER (c.close > p.close) AS n_up, count(*) FILTER (c.close < p.close) AS n_down,
           avg(c.close / p.close) AS mean_ratio
    FROM products
    JOIN stored_candles AS c USING (product)
    JOIN stored_candles AS p ON p.product = c.product AND p.timestamp = c.timestamp - 3600
    WHERE c.timestamp % 3600 = 0
    GROUP BY 1, 2
)
SELECT *, 100 * product(mean_ratio) OVER (PARTITION BY quote_asset ORDER BY timestamp) AS index_level FROM hours
