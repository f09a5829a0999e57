SELECT archive_id, saved_at, json_keys(document) AS names, json_extract(document, '$.*') AS arrays
FROM (SELECT *, if(json_valid(archive_json), archive_json, NULL) AS document FROM raw_archives)
WHERE json_type(document) = 'OBJECT'
  AND len(list_filter(json_type(document, '$.*'), lambda kind: kind <> 'ARRAY')) = 0
