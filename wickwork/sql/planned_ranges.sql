SELECT request_id, product, start_source, last_second,
       if(start_source = 'resume', resume_point, first_second) AS first_second
FROM (
    SELECT *,
           CASE
               WHEN explicit_start THEN 'explicit'
               WHEN NOT full_refresh AND resume_point IS NOT NULL THEN 'resume'
               ELSE 'default'
           END AS start_source
    FROM (${requested_ranges}) LEFT JOIN (${resume_points}) USING (product)
)
