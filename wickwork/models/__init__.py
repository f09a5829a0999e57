"""Models trained on the stored candles."""
