SELECT response_id, product,
       CASE
           WHEN http_status IS NULL THEN 'no_answer'
           WHEN http_status <> 200 THEN 'http_error'
           WHEN usable THEN 'decoded'
           ELSE 'bad_body'
       END AS outcome,
       count(pos) AS fetched, count(pos) - count(reason) AS kept, count(reason) AS skipped
FROM (${checked_responses})
LEFT JOIN (SELECT response_id, pos, ${reject_reason} AS reason FROM (${response_elements})) USING (response_id)
GROUP BY 1, 2, 3
