WITH feed AS (
    SELECT product, candle[1] AS ts, ${reject_reason} IS NULL AS valid FROM raw_candles
), counts AS (
    SELECT request_id, count(*) AS n_fetched, count(*) FILTER (valid) AS n_valid
    FROM (${planned_ranges}) JOIN feed USING (product)
    WHERE first_second <= last_second
      AND (ts BETWEEN first_second AND last_second OR (ts > 0 AND ts < 253402300800) IS NOT TRUE)
    GROUP BY request_id
)
SELECT request_id,
       if(readable, coalesce(n_fetched, 0), NULL) AS fetched,
       if(readable, coalesce(n_valid, 0), NULL) AS transformed,
       if(readable, coalesce(n_valid, 0), NULL) AS loaded
FROM (SELECT *, first_second IS NOT NULL AND last_second IS NOT NULL AS readable FROM (${bounded_requests}))
LEFT JOIN counts USING (request_id)
