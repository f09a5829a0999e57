WITH marked AS (
    SELECT *,
           [open, high, low, close, volume] IS DISTINCT FROM lag([open, high, low, close, volume]) OVER arrival AS changed
    FROM (SELECT DISTINCT * FROM (${valid_feed}))
    WINDOW arrival AS (PARTITION BY product, timestamp ORDER BY seq)
), numbered AS (
    SELECT *, (count(*) FILTER (changed) OVER (PARTITION BY product, timestamp ORDER BY seq))::INTEGER AS version
    FROM marked
)
SELECT product, timestamp, version, min(seq) AS first_seq,
       lead(min(seq)) OVER (PARTITION BY product, timestamp ORDER BY version) AS next_seq,
       arg_min(fetched_at, seq) AS fetched_at, count(*) AS n_sightings, open, high, low, close, volume
FROM numbered
GROUP BY product, timestamp, version, open, high, low, close, volume
