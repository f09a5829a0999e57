WITH batch AS (${incremental_batch})
SELECT product, ${raw_datetime} AS datetime, volume,
       ${avg_price} AS avg_price,
       ${spread_pct} AS spread_pct,
       ${price_change_pct} AS price_change_pct,
       ${cumulative_change} AS cumulative_change
FROM (${stored_with_batch})
