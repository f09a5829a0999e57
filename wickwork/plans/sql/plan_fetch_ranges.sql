SELECT request_id, product, start_source,
       strftime(make_timestamp(first_second * 1000000), '%Y-%m-%dT%H:%M:%S+00:00') AS fetch_start,
       strftime(make_timestamp(last_second * 1000000), '%Y-%m-%dT%H:%M:%S+00:00') AS fetch_end,
       if(first_second > last_second, 0, floor(last_second / 3600) - ceil(first_second / 3600) + 1)::BIGINT AS n_hours
FROM (${planned_ranges})
