WITH measures AS (
    SELECT product, ${datetime} AS datetime,
           volume AS hourly_volume, ${avg_price} AS avg_price,
           ${spread_pct} AS price_volatility, ${cumulative_change} AS price_change_trends
    FROM stored_candles
), members (report, report_set) AS (
    VALUES ('hourly_volume', 'required'), ('avg_price', 'required'),
           ('price_volatility', 'additional'), ('price_change_trends', 'additional'),
           ('hourly_volume', 'all'), ('avg_price', 'all'),
           ('price_volatility', 'all'), ('price_change_trends', 'all')
)
SELECT report_set, report, product, count(*) AS n_rows,
       min(datetime) AS first_datetime, max(datetime) AS last_datetime,
       min(measure) AS min_value, max(measure) AS max_value
FROM (UNPIVOT measures ON COLUMNS(* EXCLUDE (product, datetime)) INTO NAME report VALUE measure)
JOIN members USING (report)
GROUP BY ALL
