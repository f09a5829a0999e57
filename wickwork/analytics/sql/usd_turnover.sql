WITH listed AS (
    SELECT *, ${datetime}::DATE AS day, quote_asset || '-USD' AS rate_pair
    FROM stored_candles JOIN products USING (product)
), priced AS (
    SELECT c.*, CASE WHEN quote_asset = 'USD' THEN 1 WHEN c.timestamp - r.timestamp <= 86400 THEN r.close END AS rate
    FROM listed AS c
    ASOF LEFT JOIN stored_candles AS r ON r.product = c.rate_pair AND c.timestamp >= r.timestamp
)
SELECT base_asset, day, count(DISTINCT product) AS n_products, count(*) AS n_candles,
       count(*) - count(rate) AS n_unpriced, sum(volume * close * rate) AS usd_turnover
FROM priced
GROUP BY base_asset, day
