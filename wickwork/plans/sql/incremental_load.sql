WITH batch AS (${incremental_batch})
SELECT ${table_columns} FROM (${stored_with_batch})
