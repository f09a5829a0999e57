WITH moves AS (
    SELECT product, timestamp, (close - open) / open AS y FROM stored_candles
), fits AS (
    SELECT product, count(x) AS n_shared, regr_slope(y, x) AS slope, corr(y, x) AS r,
           count(x) >= 24 AND count(DISTINCT x) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1 AS measurable
    FROM moves LEFT JOIN (SELECT timestamp, y AS x FROM moves WHERE product = 'AAA-USD') USING (timestamp)
    GROUP BY product
)
SELECT product, n_shared, if(measurable, slope, NULL) AS beta, if(measurable, r, NULL) AS correlation FROM fits
