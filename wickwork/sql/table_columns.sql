product, timestamp, ${raw_datetime} AS datetime, open, high, low, close, volume, ${price_metrics}
