"""Predefined load jobs for a market data folder.

Each job writes its tables under ``output`` (a new scratch folder by default) and returns the result
read back from storage. Rerunning a job with the same ``output`` continues from the existing tables.
"""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.config import DEFAULTS, EPOCH_SECONDS_LIMIT
from wickwork.functions import times
from wickwork.operators.frames import alias_columns, union_all
from wickwork.plans import loads, replays, requests, upkeep
from wickwork.plans.run import run
from wickwork.reports.export import join_reports
from wickwork.runtime import run_concurrently, scratch_folder
from wickwork.sources.archives import read_archive_lines
from wickwork.sources.candle_table import CandleTable
from wickwork.sources.feeds import FeedSource
from wickwork.sources.market_data import MarketData


def _get_or_create_table(data: MarketData, output: str) -> CandleTable:
    """Return the candle table under ``output``, seeding it with the stored candles if it is new."""
    table = CandleTable(data.spark, f"{output}/candles", data.candle_layout())
    table.append(data.candles, label="stored-candles")
    return table


def first_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the candle table from the raw feed alone and return it."""
    output = output or scratch_folder(spark, "first-load")
    data = MarketData(spark, folder)
    table = CandleTable(spark, f"{output}/candles", data.candle_layout())
    loads.load_raw(table, data.raw_candles)
    return table.read()


def incremental_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load each configured product from its own watermark and return the updated table."""
    data = MarketData(spark, folder)
    table = _get_or_create_table(
        data, output or scratch_folder(spark, "incremental-load")
    )
    loads.load(table, FeedSource(data.raw_candles), data.products, defaults=DEFAULTS)
    return table.read()


def incremental_load_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run an incremental load and return the fetched, skipped, loaded and stored counts per product."""
    data = MarketData(spark, folder)
    table = _get_or_create_table(
        data, output or scratch_folder(spark, "incremental-load")
    )
    return loads.load(
        table, FeedSource(data.raw_candles), data.products, defaults=DEFAULTS
    ).products


def full_refresh_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Reload the default range and return the table. Applies corrections without deleting rows."""
    data = MarketData(spark, folder)
    table = _get_or_create_table(data, output or scratch_folder(spark, "full-refresh"))
    loads.load(
        table,
        FeedSource(data.raw_candles),
        data.products,
        full_refresh=True,
        defaults=DEFAULTS,
    )
    return table.read()


def backfill_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backfill the products and ranges of all requests with an explicit start and return the table."""
    output = output or scratch_folder(spark, "backfill")
    data = MarketData(spark, folder)
    table = _get_or_create_table(data, output)
    loads.backfill(table, data.raw_candles, data.load_requests, output)
    return table.read()


def load_and_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run an incremental load, write all four reports and return them joined into one DataFrame."""
    output = output or scratch_folder(spark, "load-and-report")
    data = MarketData(spark, folder)
    table = _get_or_create_table(data, output)
    result = run(
        table,
        FeedSource(data.raw_candles),
        f"{output}/reports",
        products=data.products,
        defaults=DEFAULTS,
    )
    value_columns = (
        "volume",
        "avg_price",
        "spread_pct",
        "price_change_pct",
        "cumulative_change",
    )
    return join_reports(list(result.reports.values()), value_columns)


def fetch_and_archive(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive the recorded responses and return request, failure and element counts per configured product."""
    output = output or scratch_folder(spark, "fetch-and-archive")
    data = MarketData(spark, folder)
    return replays.archive_responses(data.api_responses, data.products, output)


def rebuild_from_archive(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild the candle table from a fetch's audit archive alone, as in disaster recovery."""
    output = output or scratch_folder(spark, "rebuild-from-archive")
    data = MarketData(spark, folder)
    replays.archive_responses(data.api_responses, data.products, output)
    table = CandleTable(spark, f"{output}/candles")
    loads.load_raw(table, read_archive_lines(spark, f"{output}/archive"))
    return table.read()


def response_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the recorded responses into one candle table per granularity and return their union."""
    output = output or scratch_folder(spark, "response-load")
    tables = replays.CandleTables(spark, f"{output}/candles")
    replays.load_responses(tables, MarketData(spark, folder).api_responses, output)
    return tables.read()


def archive_replay(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replay every readable archive and return the updated table."""
    output = output or scratch_folder(spark, "archive-replay")
    data = MarketData(spark, folder)
    table = _get_or_create_table(data, output)
    replays.replay_archives(table, data.raw_archives, output)
    return table.read()


def strict_archive_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load only well-formed archives and return the load status of every archive."""
    output = output or scratch_folder(spark, "strict-archive-load")
    table = CandleTable(spark, f"{output}/candles")
    return replays.replay_archives_strictly(
        table, MarketData(spark, folder).raw_archives, output
    )


class SimulatedLoadFailure(Exception):
    """Raised to deliberately abort a load in order to test recovery."""


def resume_stopped_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Test recovery by failing an incremental load between writes, then rerunning it.

    The failure is injected after the candle files are written, but before the new table version is
    committed or the run's counts are saved. The two runs share only the table's folder. Returns a
    summary of the final table per product and day, including the number of candles the load added.
    """
    data = MarketData(spark, folder)
    table = _get_or_create_table(data, output or scratch_folder(spark, "resume-load"))

    def inject_failure() -> None:
        raise SimulatedLoadFailure("stopped before the new version was published")

    def run_incremental_load(target: CandleTable) -> None:
        loads.load(
            target,
            FeedSource(data.raw_candles),
            data.raw_candles,
            end=EPOCH_SECONDS_LIMIT,
            defaults=DEFAULTS,
        )

    with suppress(SimulatedLoadFailure):
        run_incremental_load(
            CandleTable(spark, table.folder.path, before_commit=inject_failure)
        )
    run_incremental_load(table)

    day = times.day_of(F.col("timestamp")).alias("day")
    initial_candles = data.stored_candles.select(
        "product", day, F.lit(True).alias("was_stored")
    )
    return (
        union_all(
            [
                table.read().select("product", day, "timestamp", "close", "volume"),
                initial_candles,
            ]
        )
        .groupBy("product", "day")
        .agg(
            *alias_columns(
                n_candles=F.count("timestamp"),
                n_added=F.count("timestamp") - F.count("was_stored"),
                last_timestamp=F.max("timestamp"),
                last_close=F.max_by("close", "timestamp"),
                volume=F.sum("volume"),
            )
        )
    )


def scheduled_incremental_loads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run one incremental load per fetch date in the feed and return the run ledger."""
    output = output or scratch_folder(spark, "scheduled-loads")
    data = MarketData(spark, folder)
    return upkeep.run_daily_loads(
        _get_or_create_table(data, output), data.raw_candles, output
    )


def gap_repair_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fill gaps from the feed and return each product's missing-hour counts before and after."""
    output = output or scratch_folder(spark, "gap-repair")
    data = MarketData(spark, folder)
    return upkeep.repair_gaps(
        _get_or_create_table(data, output), data.raw_candles, output
    )


def refresh_daily_rollup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed and return the daily rollup, with recomputed product-days flagged."""
    output = output or scratch_folder(spark, "daily-rollup")
    data = MarketData(spark, folder)
    rollup = upkeep.DailyRollup(
        spark, f"{output}/daily", data.candle_layout().coarser()
    )
    table, _ = run_concurrently(
        spark,
        lambda: _get_or_create_table(data, output),
        lambda: rollup.start_from(data.stored_candles),
    )
    rollup.refresh(table, data.raw_candles)
    return rollup.read()


def plan_fetch_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the planned fetch range and the source of its start for each request and product."""
    data = MarketData(spark, folder)
    return requests.format_ranges(
        requests.plan_ranges(data.load_requests, data.stored_candles)
    )


def run_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run each load request and return the counts it would report."""
    data = MarketData(spark, folder)
    return requests.dry_run(data.load_requests, data.stored_candles, data.raw_candles)
