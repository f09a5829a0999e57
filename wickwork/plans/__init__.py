"""Load plans: the ranges to fetch and the jobs that ingest them into the candle table."""
