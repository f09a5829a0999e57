QUALIFY row_number() OVER (PARTITION BY product, timestamp ORDER BY seq DESC) = 1
