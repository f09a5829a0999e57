SELECT feed.*
FROM (${valid_feed}) AS feed
JOIN products USING (product)
LEFT JOIN (${resume_points}) USING (product)
WHERE ts BETWEEN coalesce(resume_point, 1763337600) AND 1764028799
${last_arrival_wins}
