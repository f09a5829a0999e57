WITH hourly AS (
    SELECT *, timestamp // 3600 AS slot FROM stored_candles
    QUALIFY row_number() OVER (PARTITION BY product, timestamp // 3600 ORDER BY timestamp) = 1
), grid AS (
    SELECT product, unnest(generate_series(min(slot), max(slot))) AS slot FROM hourly GROUP BY product
), carried AS (
    SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY product ORDER BY slot) AS last_close
    FROM grid LEFT JOIN hourly USING (product, slot)
)
SELECT product, make_timestamp(slot * 3600000000) AS datetime,
       coalesce(open, last_close) AS open, coalesce(high, last_close) AS high, coalesce(low, last_close) AS low,
       last_close AS close, coalesce(volume, 0) AS volume, timestamp IS NULL AS filled
FROM carried
