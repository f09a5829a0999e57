SELECT request_id, full_refresh,
       list_distinct(if(len(product_ids) > 0, product_ids, ['AAA-USD', 'BBB-USD'])) AS product_ids,
       coalesce(range_start, '') <> '' AS explicit_start,
       if(coalesce(range_start, '') = '', 1763337600, bounds[1]) AS first_second,
       if(coalesce(range_end, '') = '', 1764028799, bounds[2]) AS last_second
FROM (SELECT *, list_transform([range_start, range_end], ${iso_seconds}) AS bounds FROM load_requests)
