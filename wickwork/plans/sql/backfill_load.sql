WITH batch AS (
    SELECT * FROM (${valid_feed}) AS feed
    WHERE EXISTS (
        SELECT 1 FROM (${requested_ranges}) AS asked
        WHERE explicit_start AND asked.product = feed.product AND feed.ts BETWEEN first_second AND last_second
    )
    ${last_arrival_wins}
)
SELECT ${table_columns} FROM (${stored_with_batch})
