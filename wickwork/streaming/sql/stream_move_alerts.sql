WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY product ORDER BY received_at, trade_id) AS number
    FROM (${counted_trades})
), anchors AS (
    SELECT product, 2::BIGINT AS number, price AS reference_price FROM numbered WHERE number = 1
    UNION ALL
    SELECT product, number + 1,
           if(price >= reference_price * 1.02 OR price <= reference_price * 0.98, price, reference_price)
    FROM anchors JOIN numbered USING (product, number)
)
SELECT trade_id, product, traded_at,
       CASE WHEN price >= reference_price * 1.02 THEN 'up' WHEN price <= reference_price * 0.98 THEN 'down' END AS direction,
       price, reference_price
FROM anchors JOIN numbered USING (product, number)
WHERE direction IS NOT NULL
