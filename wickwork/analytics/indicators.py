"""Per-product technical indicators. Gaps in the series are ignored unless the indicator is time-based."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wickwork.config import DAY, HOUR, MICROS_PER_SECOND
from wickwork.functions import times
from wickwork.functions.numbers import array_median
from wickwork.operators import bars
from wickwork.operators.frames import alias_columns, salted_join
from wickwork.operators.rolling import aggregate_trailing_halves
from wickwork.operators.series import (
    PRODUCT_HISTORY,
    SeriesSpec,
    collapse_runs,
    with_lookback,
    running_max,
    running_sum,
    unchanged,
    with_previous,
)
from wickwork.operators.smoothing import decayed_sums
from wickwork.runtime import with_size_stats
from wickwork.schemas import CANDLE_KEY

_INTRADAY_SERIES = SeriesSpec(
    ("product", "day"), ("micros", "trade_id"), HOUR * MICROS_PER_SECOND
)


def price_bands(
    candles: DataFrame, window_seconds: int = DAY, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands of the close, plus high, low and volume, over a trailing time window."""
    partial_aggs = aggregate_trailing_halves(
        candles.select(*CANDLE_KEY, "high", "low", "close", "volume"),
        ["product"],
        window_seconds,
        {
            "n": (F.count, "close"),
            "mean": (F.avg, "close"),
            "variance": (F.var_pop, "close"),
            "lowest_close": (F.min, "close"),
            "highest_close": (F.max, "close"),
            "high": (F.max, "high"),
            "low": (F.min, "low"),
            "volume": (F.sum, "volume"),
        },
    )
    older, newer = F.col("older"), F.col("newer")
    n = older["n"] + newer["n"]
    mean_diff = F.zeroifnull(older["mean"] - newer["mean"])
    sum_of_squares = (
        F.zeroifnull(older["variance"]) * older["n"]
        + newer["variance"] * newer["n"]
        + mean_diff * mean_diff * older["n"] * newer["n"] / n
    )
    min_close = F.least(older["lowest_close"], newer["lowest_close"])
    has_variance = min_close < F.greatest(
        older["highest_close"], newer["highest_close"]
    )
    mean = newer["mean"] + mean_diff * older["n"] / n
    stddev = F.when(has_variance, F.sqrt(F.try_divide(sum_of_squares, n - 1))).when(
        n > 1, 0.0
    )
    return partial_aggs.select(
        *CANDLE_KEY,
        *alias_columns(
            n_candles=n,
            mean_close=mean,
            sd_close=stddev,
            upper_band=mean + num_stddevs * stddev,
            lower_band=mean - num_stddevs * stddev,
            high_24h=F.greatest(older["high"], newer["high"]),
            low_24h=F.least(older["low"], newer["low"]),
            volume_24h=F.zeroifnull(older["volume"]) + newer["volume"],
        ),
    )


def find_crossovers(
    candles: DataFrame, fast: int = 12, slow: int = 48, tolerance: float = 1e-9
) -> DataFrame:
    """Find where the fast moving average of the close crosses the slow one by more than a relative ``tolerance``."""

    def build_moving_averages(window: WindowSpec) -> dict[str, Column]:
        return {
            "fast": F.avg("close").over(window.rowsBetween(1 - fast, 0)),
            "slow": F.avg("close").over(window.rowsBetween(1 - slow, 0)),
            "complete": F.row_number().over(window) >= slow,
        }

    fast_ma, slow_ma = F.col("fast"), F.col("slow")
    is_rising = F.when(fast_ma > slow_ma * (1 + tolerance), True).when(
        fast_ma < slow_ma * (1 - tolerance), False
    )
    closes = PRODUCT_HISTORY.split(candles.select(*CANDLE_KEY, "close"))
    signals = (
        with_lookback(closes, PRODUCT_HISTORY, slow - 1, build_moving_averages)
        .withColumn("rising", is_rising)
        .filter(F.col("complete") & F.col("rising").isNotNull())
    )
    first_value_aggs = dict.fromkeys(
        ("rising", "close", "fast", "slow"), lambda name: F.min_by(name, "timestamp")
    )
    trends = collapse_runs(
        signals,
        PRODUCT_HISTORY,
        unchanged("rising"),
        {"timestamp": F.min, **first_value_aggs},
    )
    direction = F.when(F.col("rising"), "up").otherwise("down").alias("direction")
    return trends.filter(~F.col("opens_series")).select(
        *CANDLE_KEY, direction, "close", "fast", "slow"
    )


def macd(
    candles: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, their difference ``macd``, and its EMA ``signal``.

    An EMA of another EMA is a weighted difference of the two individual EMAs, so all three lines are
    computed in a single pass over the closes. The periods must all be distinct.
    """
    decays = {period: (period - 1) / (period + 1) for period in (fast, slow, signal)}
    if len(decays) < 3:
        raise ValueError("the fast, slow and signal periods must all differ")
    closes = PRODUCT_HISTORY.split(candles.select(*CANDLE_KEY, "close"))
    is_first = F.col("before").isNull()
    terms = {
        f"ema_{period}": (
            decay,
            F.col("close") * F.when(is_first, 1.0).otherwise(1 - decay),
        )
        for period, decay in decays.items()
    }
    smoothed = decayed_sums(
        with_previous(closes, PRODUCT_HISTORY, before="close"), PRODUCT_HISTORY, **terms
    )
    ema = {period: F.col(f"ema_{period}") for period in decays}

    def build_signal_term(period: int) -> Column:
        weight = (
            decays[period] * (1 - decays[signal]) / (decays[period] - decays[signal])
        )
        return weight * (ema[period] - ema[signal])

    macd_cols = alias_columns(
        macd=ema[fast] - ema[slow],
        signal=build_signal_term(fast) - build_signal_term(slow),
    )
    return smoothed.select(*CANDLE_KEY, ema[fast], ema[slow], *macd_cols)


def rsi_and_atr(candles: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index and average true range, starting at candle ``period + 1``."""

    def build_lookback_columns(window: WindowSpec) -> dict[str, Column]:
        warm_up_remaining = F.greatest(
            period + 1 - F.row_number().over(window), F.lit(0)
        )
        return {"before": F.lag("close").over(window), "warm_up": warm_up_remaining}

    prev_close, close, high, low = map(F.col, ("before", "close", "high", "low"))
    true_range = F.greatest(
        high - low, F.abs(high - prev_close), F.abs(low - prev_close)
    )
    df = PRODUCT_HISTORY.split(candles.select(*CANDLE_KEY, "high", "low", "close"))
    df = with_lookback(df, PRODUCT_HISTORY, period, build_lookback_columns)
    df = df.withColumn("true_range", F.when(prev_close.isNotNull(), true_range))

    # Scale up the warm-up values to exactly offset their decay, so that the first result is
    # their simple average.
    decay = (period - 1) / period
    weight = F.pow(decay, -F.col("warm_up")) / period
    moves = {
        "gain": close - prev_close,
        "loss": prev_close - close,
        "range": F.col("true_range"),
    }
    terms = {
        name: (decay, F.greatest(move, F.lit(0.0)) * weight)
        for name, move in moves.items()
    }
    is_warmed_up = F.col("warm_up") == 0
    rsi = F.coalesce(
        F.try_divide(100 * F.col("gain"), F.col("gain") + F.col("loss")), F.lit(50.0)
    )
    return decayed_sums(df, PRODUCT_HISTORY, **terms).select(
        *CANDLE_KEY,
        "true_range",
        *alias_columns(
            atr=F.when(is_warmed_up, F.col("range")), rsi=F.when(is_warmed_up, rsi)
        ),
    )


def compute_max_drawdowns(candles: DataFrame) -> DataFrame:
    """Compute each product's maximum drawdown of the close, with peak, trough and recovery timestamps."""
    timestamp = F.col("timestamp")
    close = F.col("close")
    peak = F.col("peak")
    closes = candles.select(*CANDLE_KEY, "close")
    drawdown_pct = ((peak["close"] - close) / peak["close"]) * 100
    drawdown = F.struct(
        *alias_columns(depth=drawdown_pct, earliness=-timestamp, trough=timestamp), peak
    )
    max_drawdowns = with_size_stats(
        running_max(closes, PRODUCT_HISTORY, peak=F.struct(close, timestamp))
        .groupBy("product")
        .agg(F.max(drawdown).alias("fall"))
        .select("product", "fall.*")
        .filter(F.col("depth") > 0)
    )
    has_recovered = (timestamp > F.col("trough")) & (close >= peak["close"])
    return (
        salted_join(closes, max_drawdowns, ["product"], "timestamp", "left")
        .groupBy("product")
        .agg(
            *alias_columns(
                drawdown_pct=F.zeroifnull(F.max("depth")),
                peak_timestamp=F.max(peak["timestamp"]),
                trough_timestamp=F.max("trough"),
                recovery_timestamp=F.min(F.when(has_recovered, timestamp)),
            )
        )
    )


def detect_candle_patterns(candles: DataFrame, granularity: int = HOUR) -> DataFrame:
    """Detect classic one- and two-candle patterns in candles with consistent OHLC prices and a nonzero range."""
    open_, close, high, low = map(F.col, ("open", "close", "high", "low"))
    body_top = F.greatest(open_, close)
    body_bottom = F.least(open_, close)
    valid_candles = candles.filter(
        (high > low) & (body_bottom >= low) & (body_top <= high)
    )
    prev_candles = valid_candles.select(
        "product",
        *alias_columns(
            timestamp=F.col("timestamp") + granularity,
            last_open=open_,
            last_close=close,
        ),
    )

    body = body_top - body_bottom
    upper_wick = high - body_top
    lower_wick = body_bottom - low
    prev_open = F.col("last_open")
    prev_close = F.col("last_close")
    is_doji = body <= 0.1 * (high - low)
    pattern_conditions = {
        "doji": is_doji,
        "hammer": ~is_doji & (lower_wick >= 2 * body) & (upper_wick <= body),
        "shooting_star": ~is_doji & (upper_wick >= 2 * body) & (lower_wick <= body),
        "bullish_engulfing": (open_ <= prev_close)
        & (prev_close < prev_open)
        & (prev_open <= close),
        "bearish_engulfing": (close <= prev_open)
        & (prev_open < prev_close)
        & (prev_close <= open_),
    }
    pattern = F.explode(
        F.array(
            *(F.when(condition, name) for name, condition in pattern_conditions.items())
        )
    )
    return (
        valid_candles.join(prev_candles, list(CANDLE_KEY), "left")
        .select(*CANDLE_KEY, pattern.alias("pattern"), close)
        .dropna(subset="pattern")
    )


def detect_volume_spikes(
    candles: DataFrame, lookback: int = 24, factor: float = 5.0
) -> DataFrame:
    """Find candles whose volume exceeds ``factor`` times the median of the previous ``lookback`` candles."""

    def collect_recent_volumes(window: WindowSpec) -> dict[str, Column]:
        return {
            "recent": F.collect_list("volume").over(window.rowsBetween(-lookback, -1))
        }

    volume = F.col("volume")
    baseline = F.col("baseline")
    return (
        with_lookback(
            candles.select(*CANDLE_KEY, volume),
            PRODUCT_HISTORY,
            lookback,
            collect_recent_volumes,
        )
        .filter(F.size("recent") == lookback)
        .select(*CANDLE_KEY, volume, array_median(F.col("recent")).alias("baseline"))
        .filter((baseline > 0) & (volume > factor * baseline))
        .withColumn("ratio", volume / baseline)
    )


def intraday_vwap(trades: DataFrame) -> DataFrame:
    """Return each deduplicated trade with its product's cumulative volume and VWAP for the day."""
    deduplicated = _INTRADAY_SERIES.split_evenly(
        bars.deduplicate_trades(trades).withColumn("day", bars.trade_bucket(DAY))
    )
    quantity = F.col("quantity")
    totals = running_sum(
        deduplicated,
        _INTRADAY_SERIES,
        day_volume=quantity,
        turnover=F.col("price") * quantity,
    )
    traded_at, vwap = alias_columns(
        traded_at=times.from_micros(F.col("micros")),
        vwap=F.col("turnover") / F.col("day_volume"),
    )
    return totals.select("trade_id", "product", traded_at, "price", "day_volume", vwap)
