WITH archived AS (
    SELECT max(response_id) AS response_id
    FROM (${checked_responses}) JOIN products USING (product)
    WHERE usable AND granularity = 3600
    GROUP BY product, range_start, range_end
), valid AS (
    SELECT product, (response_id, pos) AS seq, ${raw_fields}
    FROM (${response_elements}) JOIN archived USING (response_id)
    WHERE ${reject_reason} IS NULL
)
SELECT ${table_columns} FROM valid ${last_arrival_wins}
