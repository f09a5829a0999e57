WITH asked AS (
    SELECT product, granularity, usable, bounds[1] AS since, bounds[2] + 1 AS until
    FROM (SELECT *, list_transform([range_start, range_end], ${iso_seconds}) AS bounds FROM (${checked_responses}))
    WHERE bounds[1] <= bounds[2]
), pieces AS (
    SELECT *, lead(edge) OVER (PARTITION BY product, granularity ORDER BY edge) AS next_edge
    FROM (SELECT DISTINCT product, granularity, unnest([since, until]) AS edge FROM asked)
), missing AS (
    SELECT product, granularity, edge, next_edge
    FROM pieces JOIN asked USING (product, granularity)
    WHERE edge >= since AND edge < until
    GROUP BY ALL
    HAVING NOT bool_or(usable)
), runs AS (
    SELECT *, next_edge - sum(next_edge - edge) OVER (PARTITION BY product, granularity ORDER BY edge) AS run
    FROM missing
)
SELECT product, granularity, min(edge) AS first_second, max(next_edge) - 1 AS last_second
FROM runs
GROUP BY product, granularity, run
