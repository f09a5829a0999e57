WITH RECURSIVE entries AS MATERIALIZED (
    SELECT product, timestamp, r / sqrt(sum(r * r) OVER own) AS weight
    FROM (SELECT *, ln(close / open) AS r FROM stored_candles)
    WINDOW own AS (PARTITION BY product)
    QUALIFY count(*) OVER own >= 48 AND sum(r * r) OVER own > 0
), links AS MATERIALIZED (
    SELECT a.product, b.product AS other
    FROM entries AS a JOIN entries AS b USING (timestamp)
    GROUP BY 1, 2
    HAVING sum(a.weight * b.weight) >= 0.8
), reached (origin, product) AS (
    SELECT product, product FROM entries
    UNION
    SELECT origin, other FROM reached JOIN links USING (product)
)
SELECT origin AS product, min(reached.product) AS group_id, count(*) AS group_size FROM reached GROUP BY origin
