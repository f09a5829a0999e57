WITH sound AS (
    SELECT *, abs(close - open) AS body,
           high - greatest(open, close) AS upper_wick, least(open, close) - low AS lower_wick,
           body <= 0.1::DOUBLE * (high - low) AS is_doji
    FROM stored_candles
    WHERE high > low AND open BETWEEN low AND high AND close BETWEEN low AND high
), shapes AS (
    SELECT c.product, c.timestamp, c.close,
           c.is_doji AS doji,
           NOT c.is_doji AND c.lower_wick >= 2 * c.body AND c.upper_wick <= c.body AS hammer,
           NOT c.is_doji AND c.upper_wick >= 2 * c.body AND c.lower_wick <= c.body AS shooting_star,
           c.open <= p.close AND p.close < p.open AND p.open <= c.close AS bullish_engulfing,
           c.close <= p.open AND p.open < p.close AND p.close <= c.open AS bearish_engulfing
    FROM sound AS c LEFT JOIN sound AS p ON p.product = c.product AND p.timestamp = c.timestamp - 3600
)
SELECT product, timestamp, pattern, close
FROM (UNPIVOT shapes ON COLUMNS(* EXCLUDE (product, timestamp, close)) INTO NAME pattern VALUE matches)
WHERE matches
