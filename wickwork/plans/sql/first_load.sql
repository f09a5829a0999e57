SELECT ${table_columns} FROM (${feed_winners})
