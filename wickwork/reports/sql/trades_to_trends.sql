WITH hourly AS (
    SELECT product, hour_start AS timestamp, ${candle_of_trades}
    FROM (${counted_trades})
    WHERE hour_start > 0
    GROUP BY ALL
)
SELECT product, ${datetime} AS datetime, open, close,
       ${price_change_pct} AS price_change_pct, ${cumulative_change} AS cumulative_change
FROM hourly
