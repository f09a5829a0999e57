"""Resolve user-submitted load requests into one time range per product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.config import DEFAULTS, HOUR, LoadDefaults
from wickwork.functions import times
from wickwork.functions.numbers import floor_div
from wickwork.functions.validation import is_valid, usable_time
from wickwork.operators.frames import (
    SMALL_SALT_COUNT,
    evaluate_once,
    alias_columns,
    salted_join,
    union_all,
)
from wickwork.operators.ranges import count_in_ranges
from wickwork.runtime import materialize
from wickwork.sources.candle_table import product_totals


def parse_bounds(requests: DataFrame, defaults: LoadDefaults = DEFAULTS) -> DataFrame:
    """Add ``start`` and ``end`` in epoch seconds, using the default if missing and null if unparseable.

    ``explicit_start`` flags requests that specify a start; ``readable`` flags those with both bounds non-null.
    """

    def is_provided(name: str) -> Column:
        return F.coalesce(F.col(name) != "", F.lit(False))

    def parse_bound(name: str, default: int) -> Column:
        return F.when(is_provided(name), times.parse_iso(F.col(name))).otherwise(
            default
        )

    start = parse_bound("range_start", defaults.start)
    end = parse_bound("range_end", defaults.end)
    is_readable = F.col("start").isNotNull() & F.col("end").isNotNull()
    with_bounds = evaluate_once(requests, start=start, end=end)
    return with_bounds.withColumns(
        {"explicit_start": is_provided("range_start"), "readable": is_readable}
    )


def explode_products(
    requests: DataFrame, defaults: LoadDefaults = DEFAULTS
) -> DataFrame:
    """Return one row per request and distinct product. Null or empty lists use the default products."""
    product_ids = F.col("product_ids")
    requested_ids = F.when(F.array_size(product_ids) > 0, product_ids).otherwise(
        F.lit(list(defaults.products))
    )
    product = F.explode(F.array_distinct(F.array_compact(requested_ids)))
    return requests.withColumn("product", product).drop("product_ids")


def plan_ranges(
    requests: DataFrame, candles: DataFrame, defaults: LoadDefaults = DEFAULTS
) -> DataFrame:
    """Return the fetch range and ``start_source`` for each request and product.

    A product resumes just after its watermark (its latest candle), unless the request has an explicit
    start or is a full refresh. Products without candles fall back to the default start.
    """
    ranges = explode_products(parse_bounds(requests, defaults), defaults)
    watermarks = product_totals(candles).select("product", "last_timestamp")
    start_source = (
        F.when(F.col("explicit_start"), "explicit")
        .when(~F.col("full_refresh") & F.col("last_timestamp").isNotNull(), "resume")
        .otherwise("default")
    )
    start = F.when(start_source == "resume", F.col("last_timestamp") + 1).otherwise(
        F.col("start")
    )
    joined = salted_join(
        ranges, watermarks, ["product"], "request_id", "left", SMALL_SALT_COUNT
    )
    return joined.select(
        "request_id",
        "product",
        *alias_columns(start_source=start_source, start=start),
        "end"
    )


def format_ranges(ranges: DataFrame) -> DataFrame:
    """Format range bounds as ISO-8601 strings and add the expected number of hourly candles."""
    start, end = F.col("start"), F.col("end")
    hours = floor_div(end, HOUR) - floor_div(start - 1, HOUR)
    return ranges.withColumns(
        {
            "fetch_start": times.format_iso_timestamp(times.from_seconds(start)),
            "fetch_end": times.format_iso_timestamp(times.from_seconds(end)),
            "n_hours": F.when(start > end, 0).otherwise(hours),
        }
    ).drop("start", "end")


def dry_run(
    requests: DataFrame,
    candles: DataFrame,
    raw: DataFrame,
    defaults: LoadDefaults = DEFAULTS,
) -> DataFrame:
    """Return the counts each request would report if run in isolation, or nulls if a bound is unparseable."""
    metrics = ["fetched", "transformed"]
    ranges = plan_ranges(requests, candles, defaults).filter(
        F.col("start") <= F.col("end")
    )
    ranges = materialize(ranges.drop("start_source"))

    ts = F.col("ts")
    feed_counts = raw.groupBy("product", usable_time().alias("ts")).agg(
        *alias_columns(fetched=F.count("*"), transformed=F.count_if(is_valid()))
    )
    in_range = count_in_ranges(
        ranges,
        feed_counts.filter(ts.isNotNull()),
        ["product"],
        ts,
        "request_id",
        metrics,
    )
    missing_ts = salted_join(
        ranges,
        feed_counts.filter(ts.isNull()),
        ["product"],
        "request_id",
        salts=SMALL_SALT_COUNT,
    )
    default_count = F.when(F.col("readable"), 0)
    all_requests = parse_bounds(requests, defaults).withColumns(
        dict.fromkeys(metrics, default_count)
    )
    return (
        union_all(
            df.select("request_id", *metrics)
            for df in (in_range, missing_ts, all_requests)
        )
        .groupBy("request_id")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .withColumn("loaded", F.col("transformed"))
    )
