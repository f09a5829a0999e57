"""Explicit schemas, passed to every reader to avoid scanning the input for schema inference."""

CANDLE_KEY = ("product", "timestamp")
OHLCV = ("open", "high", "low", "close", "volume")

# Field order of a raw candle as sent by the exchange, which differs from OHLC order.
RAW_FIELDS = ("ts", "low", "high", "open", "close", "volume")

CANDLE_COLUMNS = (
    *CANDLE_KEY,
    "datetime",
    *OHLCV,
    "avg_price",
    "price_change",
    "price_change_pct",
)

CANDLES_SCHEMA = """
    product string NOT NULL, timestamp bigint NOT NULL, datetime timestamp_ntz NOT NULL,
    open double NOT NULL, high double NOT NULL, low double NOT NULL, close double NOT NULL,
    volume double NOT NULL, avg_price double NOT NULL, price_change double NOT NULL,
    price_change_pct double NOT NULL
"""
RAW_CANDLES_SCHEMA = (
    "seq bigint, product string, fetched_at timestamp_ntz, candle array<double>"
)
STORED_CANDLES_SCHEMA = """
    product string, timestamp bigint,
    open double, high double, low double, close double, volume double
"""
PRODUCTS_SCHEMA = "product string, base_asset string, quote_asset string"
API_RESPONSES_SCHEMA = """
    response_id bigint, product string, range_start string, range_end string, granularity int,
    fetched_at timestamp_ntz, http_status int, body string
"""
RAW_ARCHIVES_SCHEMA = "archive_id bigint, saved_at timestamp_ntz, archive_json string"
LOAD_REQUESTS_SCHEMA = """
    request_id bigint, product_ids array<string>, range_start string, range_end string,
    full_refresh boolean
"""
TRADES_SCHEMA = """
    trade_id bigint, product string, traded_at timestamp_ntz, received_at timestamp_ntz,
    price double, quantity double
"""
