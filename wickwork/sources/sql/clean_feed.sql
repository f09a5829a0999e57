SELECT seq, product, timestamp,
       replace(strftime(${raw_datetime}, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS datetime,
       open, high, low, close, volume, ${price_metrics}
FROM (${valid_feed})
ORDER BY product, timestamp, seq
