SELECT * EXCLUDE (element), ${element_candle} AS candle
FROM (
    SELECT archive_id, saved_at, product, unnest(elements) AS element, unnest(range(len(elements))) AS pos
    FROM (
        SELECT archive_id, saved_at, unnest(names) AS product, json_extract(unnest(arrays), '$[*]') AS elements
        FROM (${readable_archives})
    )
)
