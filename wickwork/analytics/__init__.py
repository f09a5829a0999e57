"""Technical indicators, period summaries and relationships between products."""
