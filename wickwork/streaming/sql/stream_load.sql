WITH batch AS (${feed_winners})
SELECT ${table_columns} FROM (${stored_with_batch})
