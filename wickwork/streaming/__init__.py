"""Structured Streaming jobs that incrementally update tables as candles, responses and trades arrive."""
