${avg_price} AS avg_price,
printf('%.2f', close - open)::DOUBLE + 0.0 AS price_change,
${price_change_pct} AS price_change_pct
