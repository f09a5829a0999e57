WITH priced AS (SELECT *, ${datetime} AS datetime, ${avg_price} AS avg_price FROM stored_candles)
SELECT datetime, a.volume AS volume_a, b.volume AS volume_b, a.avg_price AS avg_price_a, b.avg_price AS avg_price_b,
       a.high AS high_a, b.high AS high_b, a.low AS low_a, b.low AS low_b
FROM (SELECT * FROM priced WHERE product = 'AAA-USD') AS a
FULL JOIN (SELECT * FROM priced WHERE product = 'BBB-USD') AS b USING (datetime)
ORDER BY datetime
