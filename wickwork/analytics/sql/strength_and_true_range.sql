WITH RECURSIVE moves AS MATERIALIZED (
    SELECT product, timestamp, number,
           greatest(close - previous, 0) AS gain, greatest(previous - close, 0) AS loss,
           if(number > 1, greatest(high - low, abs(high - previous), abs(low - previous)), NULL) AS true_range
    FROM (SELECT *, lag(close) OVER (PARTITION BY product ORDER BY timestamp) AS previous FROM (${numbered_candles}))
), smoothed AS (
    SELECT product, 15::BIGINT AS number, avg(gain) AS gains, avg(loss) AS losses, avg(true_range) AS atr
    FROM moves WHERE number BETWEEN 2 AND 15 GROUP BY product
    UNION ALL
    SELECT m.product, m.number, (13 * gains + gain) / 14, (13 * losses + loss) / 14, (13 * atr + true_range) / 14
    FROM smoothed JOIN moves AS m ON m.product = smoothed.product AND m.number = smoothed.number + 1
)
SELECT product, timestamp, true_range, atr, if(gains + losses = 0, 50, 100 * gains / (gains + losses)) AS rsi
FROM moves LEFT JOIN smoothed USING (product, number)
