"""Load raw candles into the candle table: incremental, full refresh and backfill."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wickwork.config import DEFAULTS, LoadDefaults
from wickwork.functions.validation import usable_time
from wickwork.operators import cleaning
from wickwork.operators.frames import keep_last, alias_columns, union_all
from wickwork.operators.ranges import mark_covered
from wickwork.plans.requests import explode_products, parse_bounds
from wickwork.runtime import cached, materialize, with_size_stats, scratch_scope
from wickwork.schemas import CANDLE_KEY, OHLCV
from wickwork.sources.candle_table import CandleTable
from wickwork.sources.feeds import (
    CandleSource,
    FeedSource,
    Products,
    product_frame,
    with_fixed_range,
)
from wickwork.sources.folders import generate_run_name, save_output

log = logging.getLogger(__name__)

Bound = int | str | None


@dataclass(frozen=True)
class LoadResult:
    """Row counts for a single load.

    ``loaded`` counts the valid rows submitted to the table, including duplicates and updates.
    ``products`` holds the same counts per product, plus ``skipped`` and the ``stored`` total after
    the load. It is saved at ``path``, under ``_runs`` in the table's folder.
    """

    fetched: int
    transformed: int
    loaded: int
    products: DataFrame
    path: str


def load_raw(table: CandleTable, raw: DataFrame, strict: bool = False) -> LoadResult:
    """Validate, enrich and upsert all of ``raw``, keeping each candle's latest version by arrival order."""
    return _upsert_validated(table, _validate_for_load(raw, strict))


@scratch_scope()
def load(
    table: CandleTable,
    source: CandleSource,
    products: Products = None,
    start: Bound = None,
    end: Bound = None,
    full_refresh: bool = False,
    strict: bool = False,
    defaults: LoadDefaults | None = None,
) -> LoadResult:
    """Fetch and store candles for ``products``. The load is idempotent and never deletes rows.

    Bounds are inclusive, in epoch seconds or ISO-8601. Without a ``start``, each product resumes
    after its watermark (its latest stored candle), unless ``full_refresh`` reloads the default range.
    Unspecified values come from ``defaults``, falling back to the source's defaults; a landed feed
    defaults to all of its data. Nothing is written until the entire fetch has succeeded.
    """
    table.recover()
    table.require_granularity(source.granularity)
    defaults = defaults or source.defaults()
    start_seconds = _to_epoch_seconds(start, defaults.start)
    end_seconds = _to_epoch_seconds(end, defaults.end)
    requested_products = product_frame(
        table.spark, products or defaults.products or source.products()
    )
    ranges = with_fixed_range(requested_products, start_seconds, end_seconds)
    totals = None
    if start in (None, "") and not full_refresh:
        totals = materialize(table.totals())
        resume_point = F.coalesce(F.col("last_timestamp") + 1, F.col("start"))
        ranges = with_size_stats(
            ranges.join(totals, "product", "left").select(
                "product", resume_point.alias("start"), "end"
            )
        )
    return _upsert_validated(
        table, _validate_for_load(source.fetch(ranges), strict), totals
    )


@scratch_scope()
def backfill(
    table: CandleTable,
    raw: DataFrame,
    requests: DataFrame,
    output: str,
    defaults: LoadDefaults = DEFAULTS,
) -> LoadResult:
    """Reload the ranges of all requests with an explicit start, in a single pass over ``raw``.

    Requests with an unparseable bound are skipped and written under ``output``.
    """
    parsed_requests = parse_bounds(requests, defaults)
    invalid_requests = parsed_requests.filter(~F.col("readable")).select(
        *requests.columns
    )
    save_output(invalid_requests, f"{output}/unreadable_requests")

    backfill_requests = parsed_requests.filter(
        F.col("explicit_start") & (F.col("start") <= F.col("end"))
    )
    ranges = materialize(
        explode_products(backfill_requests, defaults).select("product", "start", "end")
    )
    fetch_ranges = ranges.groupBy("product").agg(
        *alias_columns(start=F.min("start"), end=F.max("end"))
    )
    with cached(
        _deduplicate_with_counts(
            _validate_for_load(FeedSource(raw).fetch(fetch_ranges)), "ts"
        )
    ) as versions:
        with_coverage = mark_covered(
            versions, ranges, ["product"], F.coalesce("ts", F.lit(0.0))
        )
        batch = with_coverage.filter(F.col("covered") | F.col("ts").isNull()).drop(
            "covered"
        )
        return _upsert_validated(table, batch)


def _to_epoch_seconds(bound: Bound, default: int) -> int:
    if bound in (None, ""):
        return default
    if isinstance(bound, int):
        return bound
    parsed = datetime.fromisoformat(bound)
    return int(parsed.replace(tzinfo=parsed.tzinfo or UTC).timestamp())


def _validate_for_load(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Validate rows and set ``n_rows`` to 1. Rejects have a null timestamp, so they never replace valid rows."""
    return cleaning.validate(raw, strict).select(
        *CANDLE_KEY, "seq", *OHLCV, *alias_columns(ts=usable_time(), n_rows=F.lit(1))
    )


def _deduplicate_with_counts(validated: DataFrame, *extra_keys: str) -> DataFrame:
    return keep_last(
        validated, [*CANDLE_KEY, *extra_keys], "seq", n_rows=F.sum("n_rows")
    )


def _upsert_validated(
    table: CandleTable, validated: DataFrame, prior_totals: DataFrame | None = None
) -> LoadResult:
    """Deduplicate and write rows, computing the load counts from the same single scan and shuffle.

    Incremental loads pass the ``prior_totals`` they resumed from. Rows past those watermarks are
    all new, so they are appended without rereading the table.
    """
    with cached(_deduplicate_with_counts(validated).drop("seq")) as batch:
        candles = cleaning.enrich(batch.filter(F.col("timestamp").isNotNull()))
        unit_count = F.lit(1).alias("stored")
        if prior_totals is None:
            table.upsert(candles)
            return _record_run(table, batch, table.read().select("product", unit_count))
        table.append(candles)
        prior_counts = prior_totals.select(
            "product", F.col("n_candles").alias("stored")
        )
        return _record_run(
            table, batch, prior_counts.union(candles.select("product", unit_count))
        )


def _record_run(
    table: CandleTable, batch: DataFrame, stored_counts: DataFrame
) -> LoadResult:
    valid_count = F.when(F.col("timestamp").isNotNull(), F.col("n_rows"))
    batch_counts = batch.select(
        "product", *alias_columns(fetched=F.col("n_rows"), transformed=valid_count)
    )

    def sum_columns(*names: str) -> list:
        return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]

    observation = Observation()
    product_counts = (
        union_all([batch_counts, stored_counts])
        .groupBy("product")
        .agg(*sum_columns("fetched", "transformed", "stored"))
        .withColumns(
            {
                "skipped": F.col("fetched") - F.col("transformed"),
                "loaded": F.col("transformed"),
            }
        )
        .select("product", "fetched", "skipped", "transformed", "loaded", "stored")
        .observe(observation, *sum_columns("fetched", "transformed", "loaded"))
    )
    path = (table.folder / "_runs" / generate_run_name()).path
    product_counts = save_output(product_counts, path)
    log.info("loaded %s: %s", table.folder.path, observation.get)
    return LoadResult(products=product_counts, path=path, **observation.get)
