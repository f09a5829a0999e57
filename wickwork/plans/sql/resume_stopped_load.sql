WITH batch AS (
    SELECT * FROM (${feed_winners}) LEFT JOIN (${resume_points}) USING (product)
    WHERE ts >= coalesce(resume_point, 1763337600)
)
SELECT product, ${datetime}::DATE AS day,
       count(*) AS n_candles, count(seq) AS n_added,
       max(timestamp) AS last_timestamp, arg_max(close, timestamp) AS last_close, sum(volume) AS volume
FROM (SELECT * FROM stored_candles UNION ALL BY NAME SELECT * FROM batch)
GROUP BY ALL
