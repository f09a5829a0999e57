SELECT * EXCLUDE (element), ${element_candle} AS candle
FROM (
    SELECT response_id, product, granularity,
           unnest(elements) AS element, unnest(range(len(elements)))::INTEGER AS pos
    FROM (SELECT *, json_extract(if(usable, body, '[]'), '$[*]') AS elements FROM (${checked_responses}))
)
