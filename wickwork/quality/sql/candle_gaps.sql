WITH occupied AS (
    SELECT DISTINCT product, timestamp // 3600 AS slot FROM stored_candles
), missing AS (
    SELECT product, slot AS gap, unnest(range(previous + 1, slot)) AS absent
    FROM (SELECT *, lag(slot) OVER (PARTITION BY product ORDER BY slot) AS previous FROM occupied)
)
SELECT product,
       make_timestamp(min(absent) * 3600000000) AS gap_start,
       make_timestamp(max(absent) * 3600000000) AS gap_end,
       count(*) AS missing_hours,
       count(*) - count(slot) AS outage_hours
FROM missing LEFT JOIN (SELECT DISTINCT slot FROM occupied) ON slot = absent
GROUP BY product, gap
