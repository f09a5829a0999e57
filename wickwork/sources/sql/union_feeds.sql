WITH everything AS (
    SELECT 'feed' AS source, seq AS source_id, product, candle FROM raw_candles
    UNION ALL
    SELECT 'response', response_id, product, candle FROM (${response_elements}) WHERE granularity = 3600
    UNION ALL
    SELECT 'archive', archive_id, product, candle FROM (${archive_elements})
)
SELECT source, source_id, product, timestamp, open, high, low, close, volume
FROM (SELECT *, ${raw_fields} FROM everything WHERE ${reject_reason} IS NULL)
