WITH peaks AS (
    SELECT *, max(close) OVER (PARTITION BY product ORDER BY timestamp) AS peak FROM stored_candles
), worst AS (
    SELECT product, peak, ((peak - close) / peak) * 100 AS drawdown_pct, if(close < peak, timestamp, NULL) AS trough
    FROM peaks
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY drawdown_pct DESC, timestamp) = 1
)
SELECT product, drawdown_pct,
       max(timestamp) FILTER (timestamp < trough AND close = peak) AS peak_timestamp,
       trough AS trough_timestamp,
       min(timestamp) FILTER (timestamp > trough AND close >= peak) AS recovery_timestamp
FROM worst JOIN stored_candles USING (product)
GROUP BY product, drawdown_pct, trough
