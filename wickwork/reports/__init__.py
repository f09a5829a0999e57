"""Chart time series, report exports and candle table lookups."""
