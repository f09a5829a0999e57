WITH batch AS (
    SELECT * FROM (${valid_feed}) SEMI JOIN products USING (product)
    WHERE ts BETWEEN 1763337600 AND 1764028799
    ${last_arrival_wins}
)
SELECT ${table_columns} FROM (${stored_with_batch})
