WITH counts AS (
    SELECT archive_id,
           count(pos) AS n_fetched,
           count(pos) FILTER (reason = 'malformed') AS n_malformed,
           count(pos) FILTER (reason IS NULL) AS n_valid
    FROM (${readable_archives})
    LEFT JOIN (SELECT archive_id, pos, ${reject_reason} AS reason FROM (${archive_elements})) USING (archive_id)
    GROUP BY archive_id
)
SELECT archive_id,
       CASE WHEN n_fetched IS NULL THEN 'unreadable' WHEN n_malformed > 0 THEN 'malformed' ELSE 'loaded' END AS status,
       n_fetched, n_malformed,
       if(n_malformed = 0, n_valid, 0) AS n_loaded
FROM raw_archives LEFT JOIN counts USING (archive_id)
