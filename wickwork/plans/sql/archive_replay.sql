WITH batch AS (
    SELECT * FROM (
        SELECT product, (saved_at, archive_id, pos) AS seq, ${raw_fields}
        FROM (${archive_elements})
        WHERE ${reject_reason} IS NULL
    )
    ${last_arrival_wins}
)
SELECT ${table_columns} FROM (${stored_with_batch})
