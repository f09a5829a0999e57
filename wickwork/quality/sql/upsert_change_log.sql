SELECT product, timestamp,
       CASE WHEN was.close IS NOT NULL THEN 'replaced' WHEN timestamp < resume_point THEN 'late' ELSE 'new' END AS change,
       seq, was.close AS old_close, now.close AS new_close, was.volume AS old_volume, now.volume AS new_volume
FROM (${feed_winners}) AS now
LEFT JOIN stored_candles AS was USING (product, timestamp)
LEFT JOIN (${resume_points}) USING (product)
WHERE [now.open, now.high, now.low, now.close, now.volume]
      IS DISTINCT FROM [was.open, was.high, was.low, was.close, was.volume]
