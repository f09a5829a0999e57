WITH requests AS (
    SELECT product, json_array_length(arg_max(body, response_id) FILTER (usable)) AS n_elements
    FROM (${checked_responses})
    WHERE granularity = 3600
    GROUP BY product, range_start, range_end
)
SELECT products.product,
       count(requests.product) AS n_requests,
       count(requests.product) - count(n_elements) AS n_failed_requests,
       coalesce(sum(n_elements), 0)::BIGINT AS n_fetched
FROM products LEFT JOIN requests ON requests.product = products.product
GROUP BY products.product
