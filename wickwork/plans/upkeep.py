"""Maintenance jobs for the candle table and its daily rollup."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickwork.config import DAY, DEFAULTS, HOUR, LoadDefaults
from wickwork.functions import times
from wickwork.functions.numbers import floor_to
from wickwork.operators import cleaning
from wickwork.operators.bars import ohlcv_aggregates
from wickwork.operators.frames import keep_last, alias_columns, salted_join, union_all
from wickwork.quality.feed import changed_candles
from wickwork.quality.gaps import find_gaps
from wickwork.runtime import cached, empty_frame, materialize, with_size_stats
from wickwork.schemas import CANDLE_KEY, OHLCV
from wickwork.sources.candle_table import CandleTable
from wickwork.sources.folders import Location, WorkFolder, save_output
from wickwork.sources.tables import Layout, ParquetTable

_LEDGER = """
    run_date date, product string, n_loaded bigint, n_too_old bigint, n_invalid bigint,
    n_stored bigint, last_timestamp bigint
"""
_DAILY_SUMMARY_SCHEMA = """
    product string NOT NULL, timestamp bigint NOT NULL,
    open double, high double, low double, close double, volume double,
    n_candles bigint, refreshed boolean
"""


def load_new_candles(
    table: CandleTable,
    raw: DataFrame,
    ledger_path: str,
    defaults: LoadDefaults = DEFAULTS,
) -> None:
    """Append the valid rows of ``raw`` that are newer than their product's watermark.

    Writes one row per product in ``raw`` to ``ledger_path``, with its row counts by load status and
    its table totals after the load.
    """
    table.recover()
    statuses = ["n_loaded", "n_too_old", "n_invalid"]
    resume_point = F.coalesce(F.col("last_timestamp") + 1, F.lit(defaults.start))
    status = (
        F.when(F.col("timestamp").isNull(), "n_invalid")
        .when(F.col("ts") >= resume_point, "n_loaded")
        .otherwise("n_too_old")
    )
    prior_total_columns = ["n_candles", "last_timestamp"]
    is_new = F.col("fate") == "n_loaded"
    classified = (
        salted_join(
            cleaning.validate(raw),
            with_size_stats(table.totals()),
            ["product"],
            "seq",
            "left",
        )
        .select(
            *CANDLE_KEY, "seq", "ts", *OHLCV, *prior_total_columns, status.alias("fate")
        )
        .withColumn("timestamp", F.when(is_new, F.col("timestamp")))
    )
    with cached(
        keep_last(classified, [*CANDLE_KEY, "fate"], "seq", n_rows=F.count("*"))
    ) as batch:
        table.append(cleaning.enrich(batch.filter(is_new)))
        ledger_entries = batch.groupBy("product").agg(
            *(
                F.sum(F.col("n_rows") * (F.col("fate") == name).cast("long")).alias(
                    name
                )
                for name in statuses
            ),
            *alias_columns(
                n_stored=F.coalesce(F.max("n_candles"), F.lit(0))
                + F.count("timestamp"),
                last_timestamp=F.greatest(F.max("last_timestamp"), F.max("timestamp")),
            ),
        )
        save_output(ledger_entries, ledger_path)


def run_daily_loads(table: CandleTable, raw: DataFrame, output: str) -> DataFrame:
    """Run :func:`load_new_candles` once per UTC day of ``fetched_at``, and return the ledger of all runs.

    The table is the only state shared between runs. The feed is scanned once, to stage it partitioned by day.
    """
    spark = table.spark
    staging_dir = WorkFolder(Location(spark, f"{output}/inbox"))
    with_run_date = raw.select(
        "seq", "product", "candle", F.col("fetched_at").cast("date").alias("run_date")
    )
    with_run_date.write.partitionBy("run_date").parquet(staging_dir.path)
    partitions = sorted(
        staging_dir.names(), key=lambda name: date.fromisoformat(name.partition("=")[2])
    )
    for partition in partitions:
        daily_batch = spark.read.schema(with_run_date.drop("run_date").schema).parquet(
            (staging_dir / partition).path
        )
        load_new_candles(table, daily_batch, f"{output}/ledger/{partition}")
    staging_dir.remove()

    schema = StructType.fromDDL(_LEDGER)
    if not partitions:
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(f"{output}/ledger").select(*schema.names)


def repair_gaps(table: CandleTable, raw: DataFrame, output: str) -> DataFrame:
    """Fill missing hours within each product's history from ``raw``, without modifying existing rows.

    Remaining gaps are written to ``remaining_holes`` under ``output``. Returns per-product counts of
    missing hours before and after, repaired candles and stored candles.
    """
    table.recover()
    timestamp = F.col("timestamp")
    existing_hours = table.read().select(
        "product", floor_to(timestamp, HOUR).alias("timestamp")
    )
    missing_candles = (
        cleaning.latest_candles(raw)
        .filter(timestamp % HOUR == 0)
        .join(existing_hours, list(CANDLE_KEY), "left_anti")
    )
    repairs = materialize(
        salted_join(missing_candles, table.totals(), ["product"], "timestamp")
        .filter(timestamp.between(F.col("first_timestamp"), F.col("last_timestamp")))
        .select(*CANDLE_KEY, "ts", *OHLCV)
    )
    table.append(cleaning.enrich(repairs))

    remaining_gaps = save_output(find_gaps(table.read()), f"{output}/remaining_holes")
    metrics = {
        "repaired": (repairs, 1),
        "holes_after": (remaining_gaps, F.col("missing_hours")),
        "n_candles": (table.read(), 1),
    }
    return (
        union_all(
            df.select("product", F.lit(count).alias(name))
            for name, (df, count) in metrics.items()
        )
        .groupBy("product")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics))
        .select(
            "product",
            (F.col("repaired") + F.col("holes_after")).alias("holes_before"),
            *metrics,
        )
    )


class DailyRollup:
    """A summary table with one row per product and UTC day, kept in sync with a candle table."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout = Layout("year")):
        self.table = ParquetTable(
            spark, path, _DAILY_SUMMARY_SCHEMA, CANDLE_KEY, layout
        )

    def start_from(self, candles: DataFrame) -> None:
        """Initialise the rollup from ``candles``. No-op if it is already initialised."""
        self.table.append(
            _summarise_days(candles, refreshed=False), label="first-summary"
        )

    def refresh(self, candle_table: CandleTable, raw: DataFrame) -> None:
        """Upsert ``raw`` into ``candle_table`` and recompute only the affected product-days.

        The rollup is written first, so if the job fails between the two writes, the next run detects
        the same changes and completes the update.
        """
        candle_table.recover()
        columns = [*CANDLE_KEY, *OHLCV]
        with cached(cleaning.latest_candles(raw)) as latest:
            stored = candle_table.read(candle_table.partitions_of(latest)).select(
                *columns
            )
            changes = materialize(
                changed_candles(latest, stored).select(*columns, "ts")
            )

        day = floor_to(F.col("timestamp"), DAY).alias("day")
        affected_day_candles = (
            union_all([stored.join(changes, list(CANDLE_KEY), "left_anti"), changes])
            .select(*columns, day)
            .join(
                changes.select("product", day).distinct(),
                ["product", "day"],
                "left_semi",
            )
        )
        with cached(
            _summarise_days(affected_day_candles, refreshed=True)
        ) as daily_summary:
            self.table.upsert(daily_summary)
        candle_table.upsert(cleaning.enrich(changes))

    def read(self) -> DataFrame:
        daily_summary = self.table.read().withColumn(
            "timestamp", times.day_of(F.col("timestamp"))
        )
        return daily_summary.withColumnRenamed("timestamp", "day")


def _summarise_days(candles: DataFrame, refreshed: bool) -> DataFrame:
    return (
        candles.groupBy("product", floor_to(F.col("timestamp"), DAY).alias("midnight"))
        .agg(
            *ohlcv_aggregates(),
            *alias_columns(n_candles=F.count("*"), refreshed=F.lit(refreshed)),
        )
        .withColumnRenamed("midnight", "timestamp")
    )
