SELECT product, timestamp, ${price_change_pct} AS price_change_pct, ${cumulative_change} AS cumulative_change
FROM (${feed_winners})
