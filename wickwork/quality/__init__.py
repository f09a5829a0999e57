"""Data quality checks for the raw feed, exchange API calls and the candle table."""
