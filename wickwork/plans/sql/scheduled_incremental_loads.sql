WITH feed AS (
    SELECT product, fetched_at::DATE AS run_date,
           if(${reject_reason} IS NULL, TRY_CAST(trunc(candle[1]) AS BIGINT), NULL) AS timestamp
    FROM raw_candles
), stored AS (
    SELECT product, count(*) AS n_before, max(timestamp) AS last_before FROM stored_candles GROUP BY product
), runs AS (
    -- A valid row was either loaded or lies before the resume point, so all may count towards it.
    SELECT product, run_date, n_before, last_before,
           greatest(coalesce(last_before + 1, 1763337600), max(max(timestamp)) OVER earlier + 1) AS resume_point
    FROM feed LEFT JOIN stored USING (product)
    GROUP BY product, run_date, n_before, last_before
    WINDOW earlier AS (PARTITION BY product ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), outcomes AS (
    SELECT run_date, product, n_before, last_before,
           count(*) FILTER (timestamp >= resume_point) AS n_loaded,
           count(*) FILTER (timestamp < resume_point) AS n_too_old,
           count(*) FILTER (timestamp IS NULL) AS n_invalid,
           count(DISTINCT timestamp) FILTER (timestamp >= resume_point) AS n_added,
           max(timestamp) FILTER (timestamp >= resume_point) AS last_added
    FROM feed JOIN runs USING (product, run_date)
    GROUP BY ALL
)
SELECT run_date, product, n_loaded, n_too_old, n_invalid,
       (coalesce(n_before, 0) + sum(n_added) OVER so_far)::BIGINT AS n_stored,
       greatest(last_before, max(last_added) OVER so_far) AS last_timestamp
FROM outcomes
WINDOW so_far AS (PARTITION BY product ORDER BY run_date)
