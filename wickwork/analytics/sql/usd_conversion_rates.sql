WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT product, base_asset, quote_asset, max(timestamp) AS latest, arg_max(close, timestamp) AS close
    FROM products JOIN stored_candles USING (product)
    GROUP BY ALL
), links AS (
    SELECT *, base_asset AS asset, quote_asset AS nearer FROM pairs
    UNION ALL
    SELECT *, quote_asset, base_asset FROM pairs
), valued (asset, hops, via_product, usd_rate) USING KEY (asset) AS (
    SELECT 'USD', 0, NULL::VARCHAR, 1::DOUBLE
    UNION ALL
    SELECT links.asset, hops + 1, product, if(links.asset = base_asset, usd_rate * close, usd_rate / close)
    FROM valued JOIN links ON nearer = valued.asset
    WHERE links.asset NOT IN (SELECT asset FROM recurring.valued)
    QUALIFY row_number() OVER (PARTITION BY links.asset ORDER BY latest DESC, product) = 1
)
SELECT asset, hops, via_product, usd_rate
FROM (SELECT base_asset AS asset FROM products UNION SELECT quote_asset FROM products)
LEFT JOIN valued USING (asset)
