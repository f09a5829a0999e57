WITH batch AS (${feed_winners}), final AS (
    SELECT *, ${datetime}::DATE AS day
    FROM (${stored_with_batch})
    LEFT JOIN (SELECT *, true AS unchanged FROM stored_candles) USING (product, timestamp, open, high, low, close, volume)
)
SELECT product, day, ${candle_of_candles}, count(*) AS n_candles, bool_or(unchanged IS NULL) AS refreshed
FROM final AS c
GROUP BY product, day
