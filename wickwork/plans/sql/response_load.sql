SELECT granularity, ${table_columns}
FROM (SELECT *, ${raw_fields} FROM (${response_elements}) WHERE ${reject_reason} IS NULL)
QUALIFY row_number() OVER (PARTITION BY granularity, product, timestamp ORDER BY response_id DESC, pos DESC) = 1
