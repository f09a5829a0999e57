SELECT * EXCLUDE (product_ids), unnest(product_ids) AS product FROM (${bounded_requests})
