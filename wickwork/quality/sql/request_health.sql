WITH attempts AS (
    SELECT *,
           response_id = min(response_id) OVER request AS is_first,
           bool_or(usable) OVER request AS answered
    FROM (${checked_responses})
    WINDOW request AS (PARTITION BY product, granularity, range_start, range_end)
)
SELECT product, count(*) AS n_attempts,
       count(*) FILTER (usable) AS n_usable,
       count(*) FILTER (http_status IS NULL) AS n_no_answer,
       count(*) FILTER (http_status <> 200) AS n_http_error,
       count(*) FILTER (http_status = 200 AND NOT usable) AS n_bad_body,
       count(*) FILTER (json_array_length(if(usable, body, NULL)) = 0) AS n_empty,
       count(*) FILTER (is_first) AS n_requests,
       count(*) FILTER (is_first AND answered AND NOT usable) AS n_recovered,
       count(*) FILTER (is_first AND NOT answered) AS n_lost
FROM attempts
GROUP BY product
