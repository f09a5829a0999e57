WITH wider AS (
    SELECT granularity, product, c.timestamp // granularity * granularity AS timestamp,
           ${candle_of_candles}, count(*) AS n_candles
    FROM (SELECT *, unnest([21600, 86400]) AS granularity FROM stored_candles) AS c
    GROUP BY 1, 2, 3
)
SELECT *, ${price_metrics} FROM wider
