WITH changes AS (
    SELECT product, timestamp, ((close - open) / open) * 100 AS change_pct FROM stored_candles
    QUALIFY count(*) OVER (PARTITION BY product) >= 24
), centred AS (
    SELECT *, median(change_pct) OVER (PARTITION BY product) AS median_change FROM changes
), scaled AS (
    SELECT *, median(abs(change_pct - median_change)) OVER (PARTITION BY product) AS mad FROM centred
)
SELECT *, 0.6745 * (change_pct - median_change) / mad AS score
FROM scaled
WHERE mad > 0 AND abs(score) > 3.5
