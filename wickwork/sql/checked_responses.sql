SELECT *,
       coalesce(http_status = 200 AND json_type(if(json_valid(body), body, NULL)) = 'ARRAY', false) AS usable
FROM api_responses
