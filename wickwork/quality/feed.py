"""Data quality metrics for the raw feed: rejected rows, revisions, freshness and duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickwork.config import DAY, HOUR, MICROS_PER_SECOND
from wickwork.functions import times
from wickwork.functions.numbers import floor_div
from wickwork.functions.validation import REJECTION_REASONS, reject_reason
from wickwork.operators import cleaning
from wickwork.operators.frames import keep_last, alias_columns, salted_join, union_all
from wickwork.operators.quantiles import exact_quantiles
from wickwork.operators.series import (
    SeriesSpec,
    collapse_runs,
    running_sum,
    cumulative_window,
    unchanged,
    with_next,
)
from wickwork.runtime import materialize, task_count
from wickwork.schemas import CANDLE_KEY, OHLCV
from wickwork.sources.candle_table import product_totals

# HyperLogLog sketches use 2**14 registers, for a standard error of 0.8%.
_SKETCH_BITS = 14

# Size hash buckets so that one without a hot key holds about a tenth of the hot-key row threshold.
_SLOTS_PER_LIMIT = 10


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return distinct invalid rows unchanged, with the first failed rule and an occurrence count (``copies``)."""
    rejected = raw.withColumn("reason", reject_reason()).dropna(subset="reason")
    return rejected.groupBy(*rejected.columns).agg(F.count("*").alias("copies"))


def validation_counts(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Count fetched, kept and skipped rows per product, by rule. Listed ``products`` without rows get zeros."""
    reason = F.col("reason")
    reason_counts = raw.groupBy("product", reject_reason().alias("reason")).count()
    conditions = {
        "fetched": F.lit(True),
        "kept": reason.isNull(),
        "skipped": reason.isNotNull(),
        **{name: reason == name for name in REJECTION_REASONS},
    }
    counts = {
        name: F.sum(F.when(condition, F.col("count")).otherwise(0))
        for name, condition in conditions.items()
    }
    zero_counts = products.select("product", F.lit(0).alias("count"))
    return (
        union_all([reason_counts, zero_counts])
        .groupBy("product")
        .agg(*alias_columns(**counts))
    )


def changed_candles(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows of ``latest`` that an upsert would insert or update, with any existing values in ``old``."""
    existing = stored.select(*CANDLE_KEY, F.struct(*OHLCV).alias("old"))
    return latest.join(existing, list(CANDLE_KEY), "left").filter(
        ~F.col("old").eqNullSafe(F.struct(*OHLCV))
    )


def change_log(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the changes that a full reload would apply.

    Candles are classified as ``replaced``, ``new`` or ``late``. Late candles are missing from the table
    but older than the product's watermark, so incremental loads never pick them up.
    """
    change_type = (
        F.when(F.col("old").isNotNull(), "replaced")
        .when(F.col("timestamp") < F.col("last_timestamp"), "late")
        .otherwise("new")
    )
    changes = changed_candles(cleaning.latest_candles(raw), stored)
    return salted_join(
        changes, product_totals(stored), ["product"], "timestamp", "left"
    ).select(
        *CANDLE_KEY,
        *alias_columns(
            change=change_type,
            seq=F.col("seq"),
            old_close=F.col("old.close"),
            new_close=F.col("close"),
            old_volume=F.col("old.volume"),
            new_volume=F.col("volume"),
        ),
    )


def revision_history(raw: DataFrame, block_rows: int = 100_000) -> DataFrame:
    """Return every version of each candle, numbered in arrival order.

    Most candles have only a few rows and use a single window partition each. Hot keys with more than
    ``block_rows`` rows are processed in blocks of that many ``seq`` values. A task holds several copies
    of its rows while sorting and grouping, so the partition count scales with the size of the feed.
    """
    keys, row_count = list(CANDLE_KEY), raw.count()
    num_partitions = task_count(raw.sparkSession, row_count)
    valid = cleaning.valid_candles(raw).select(*keys, "seq", "fetched_at", *OHLCV)
    hot_keys = materialize(_find_hot_keys(valid, row_count, block_rows))
    non_skewed = salted_join(valid, hot_keys, keys, "seq", "left_anti")
    versions = _versions(non_skewed.repartition(num_partitions, *keys).distinct(), None)
    if hot_keys.isEmpty():
        return versions
    skewed = salted_join(valid, hot_keys, keys, "seq", "left_semi")
    return versions.unionByName(_versions(skewed.distinct(), block_rows))


def _find_hot_keys(candles: DataFrame, row_count: int, threshold: int) -> DataFrame:
    """Return keys with over ``threshold`` rows. Counts by hash bucket first, then by key only in oversized buckets."""
    num_buckets = _SLOTS_PER_LIMIT * row_count // threshold + 1
    bucketed = candles.withColumn(
        "slot", F.pmod(F.xxhash64(*CANDLE_KEY), F.lit(num_buckets))
    )
    hot_buckets = materialize(
        bucketed.groupBy("slot")
        .count()
        .filter(F.col("count") > threshold)
        .select("slot")
    )
    candidates = salted_join(bucketed, hot_buckets, ["slot"], "seq", "left_semi")
    return (
        candidates.groupBy(*CANDLE_KEY)
        .count()
        .filter(F.col("count") > threshold)
        .select(*CANDLE_KEY)
    )


def _versions(candles: DataFrame, block_size: int | None) -> DataFrame:
    series = SeriesSpec(CANDLE_KEY, ("first_seq",), block_size)
    records = candles.select(
        *CANDLE_KEY,
        "fetched_at",
        *alias_columns(
            first_seq=F.col("seq"), n_sightings=F.lit(1), values=F.struct(*OHLCV)
        ),
    )
    aggregations = {
        "first_seq": F.min,
        "fetched_at": lambda name: F.min_by(name, "first_seq"),
        "n_sightings": F.sum,
        "values": F.min,
    }
    runs = collapse_runs(records, series, unchanged("values"), aggregations).drop(
        "opens_series"
    )
    versions = running_sum(
        materialize(runs) if block_size else runs, series, version=F.lit(1)
    )
    return with_next(versions, series, next_seq="first_seq").select(
        *CANDLE_KEY,
        F.col("version").cast("int"),
        *("first_seq", "next_seq", "fetched_at", "n_sightings", "values.*"),
    )


def summarise_as_of(
    raw: DataFrame, first_cutoff: int, num_cutoffs: int, step: int = DAY
) -> DataFrame:
    """Return point-in-time summaries per product of the candles fetched strictly before each cutoff.

    Each row is assigned to the first cutoff that includes it, so the feed is scanned and shuffled once.
    """
    offset_micros = (
        times.to_micros(F.col("fetched_at")) - first_cutoff * MICROS_PER_SECOND
    )
    cutoff_index = F.greatest(
        floor_div(offset_micros, step * MICROS_PER_SECOND) + 1, F.lit(0)
    )
    candles = (
        cleaning.valid_candles(raw)
        .select(*CANDLE_KEY, "seq", "close", "volume", cutoff_index.alias("seen"))
        .filter(F.col("seen") < num_cutoffs)
    )
    cutoff_window = Window.partitionBy(*CANDLE_KEY).orderBy("seen")
    return (
        keep_last(candles, [*CANDLE_KEY, "seen"], "seq")
        .withColumns(
            {
                "known": F.max(F.struct("seq", "close", "volume")).over(
                    cumulative_window(cutoff_window)
                ),
                "until": F.lead("seen", default=num_cutoffs).over(cutoff_window) - 1,
            }
        )
        .withColumn("cutoff", F.explode(F.sequence("seen", "until")))
        .groupBy(
            times.from_seconds(F.col("cutoff") * step + first_cutoff).alias("as_of"),
            "product",
        )
        .agg(
            *alias_columns(
                n_candles=F.count("*"),
                total_volume=F.sum("known.volume"),
                last_timestamp=F.max("timestamp"),
                last_close=F.max_by("known.close", "timestamp"),
            )
        )
    )


def measure_freshness(raw: DataFrame, granularity: int = HOUR) -> DataFrame:
    """Summarise, per product, the delay in seconds from a candle's close to its first fetch once closed.

    Candles that were only fetched before closing are counted in ``n_unfinished``.
    """
    end_micros = (F.col("timestamp") + granularity) * MICROS_PER_SECOND
    delay_micros = times.to_micros(F.col("fetched_at")) - end_micros
    delays = materialize(
        cleaning.valid_candles(raw)
        .groupBy(*CANDLE_KEY)
        .agg(
            (F.min(F.when(delay_micros >= 0, delay_micros)) / MICROS_PER_SECOND).alias(
                "delay"
            )
        )
    )
    counts = delays.groupBy("product").agg(
        *alias_columns(
            n_candles=F.count("*"),
            n_unfinished=F.count_if(F.col("delay").isNull()),
            max_delay=F.max("delay"),
        )
    )
    quantiles = exact_quantiles(
        delays, ["product"], "delay", "timestamp", median_delay=0.5, p95_delay=0.95
    )
    return counts.join(quantiles, "product", "left").select(
        "product", "n_candles", "n_unfinished", "median_delay", "p95_delay", "max_delay"
    )


def estimate_redundancy(raw: DataFrame) -> DataFrame:
    """Return the valid row count and approximate distinct product and candle counts per fetch date.

    Only fixed-size HyperLogLog sketches are shuffled, and the cumulative union processes one row per day.
    """
    daily_sketches = (
        cleaning.valid_candles(raw)
        .groupBy(F.col("fetched_at").cast("date").alias("day"))
        .agg(
            *alias_columns(
                n_rows=F.count("*"),
                products=F.hll_sketch_agg(F.xxhash64("product"), _SKETCH_BITS),
                candles=F.hll_sketch_agg(F.xxhash64(*CANDLE_KEY), _SKETCH_BITS),
            )
        )
    )
    cumulative_sketch = F.hll_union_agg("candles").over(
        cumulative_window(Window.orderBy("day"))
    )
    return daily_sketches.select(
        "day",
        "n_rows",
        *alias_columns(
            distinct_products=F.hll_sketch_estimate("products"),
            distinct_candles=F.hll_sketch_estimate("candles"),
            distinct_to_date=F.hll_sketch_estimate(cumulative_sketch),
        ),
    )
