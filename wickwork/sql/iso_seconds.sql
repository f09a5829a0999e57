lambda text: CASE
    WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
    THEN epoch(TRY_CAST(text[1:19] AS TIMESTAMP))::BIGINT
         - coalesce(if(text[20] = '-', -1, 1) * epoch(TRY_CAST(text[21:25] || ':00' AS TIME))::BIGINT, 0)
END
