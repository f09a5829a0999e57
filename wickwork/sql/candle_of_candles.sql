arg_min(c.open, c.timestamp) AS open, max(c.high) AS high, min(c.low) AS low,
arg_max(c.close, c.timestamp) AS close, sum(c.volume) AS volume
