WITH batch AS (${incremental_batch}), ranges AS (
    SELECT product, coalesce(resume_point, 1763337600) AS first_second
    FROM products LEFT JOIN (${resume_points}) USING (product)
), counts AS (
    SELECT product, count(*) AS n_fetched, count(${reject_reason}) AS n_skipped
    FROM raw_candles JOIN ranges USING (product)
    WHERE first_second <= 1764028799
      AND (candle[1] BETWEEN first_second AND 1764028799
           OR (candle[1] > 0 AND candle[1] < 253402300800) IS NOT TRUE)
    GROUP BY product
), totals AS (
    SELECT product, count(*) AS n_stored FROM (${stored_with_batch}) GROUP BY product
)
SELECT product, coalesce(n_fetched, 0) AS fetched, coalesce(n_skipped, 0) AS skipped,
       fetched - skipped AS transformed, fetched - skipped AS loaded, coalesce(n_stored, 0) AS stored
FROM counts FULL JOIN totals USING (product)
