CASE WHEN json_type(element) = 'ARRAY' THEN list_transform(
    json_extract(element, '$[*]'),
    lambda entry: if(json_type(entry) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(entry::VARCHAR AS DOUBLE), NULL)
) END
