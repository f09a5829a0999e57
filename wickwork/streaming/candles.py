"""Streaming jobs over raw candles. All accept arbitrarily late data and are independent of arrival order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.config import DAY, HOUR, MICROS_PER_SECOND, WEEK
from wickwork.functions import prices, times
from wickwork.functions.numbers import floor_div, floor_to
from wickwork.operators import cleaning
from wickwork.operators.bars import ohlcv_aggregates
from wickwork.operators.frames import (
    keep_last,
    alias_columns,
    salted_semi_join,
    salted_join,
)
from wickwork.reports.series import (
    SUBTOTAL_SCHEMA,
    change_subtotals,
    with_cumulative_change,
)
from wickwork.runtime import cached, run_concurrently
from wickwork.schemas import CANDLE_KEY, OHLCV
from wickwork.sources.candle_table import CandleTable
from wickwork.sources.folders import save_output
from wickwork.sources.tables import Layout, ParquetTable
from wickwork.streaming.job import StreamJob


class CandleLoad(StreamJob):
    """Upserts candles as they arrive.

    The table stores each row's ``seq`` so that a late-arriving old version cannot overwrite a newer one.
    Rows from batch loads have no ``seq`` and are always overwritten. Counts of invalid rows are written
    to ``skipped``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: Layout = Layout(),
        granularity: int = HOUR,
    ):
        super().__init__(spark, folder)
        self.table = CandleTable(spark, f"{folder}/candles", layout, granularity)

    def start_from(self, candles: DataFrame) -> None:
        """Seed the table with historical candles, unless it has already been seeded."""
        self.table.append(candles, "stored-candles")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        skipped_counts = (
            cleaning.validate(batch)
            .dropna(subset="reason")
            .groupBy("product", "reason")
            .count()
        )
        run_concurrently(
            self.spark,
            lambda: self._upsert(batch),
            lambda: save_output(
                skipped_counts, f"{self.folder}/skipped/batch={batch_id}"
            ),
        )

    def _upsert(self, raw_candles: DataFrame) -> None:
        def is_newer(new: Column, old: Column) -> Column:
            return old["seq"].isNull() | (new["seq"] > old["seq"])

        # Left uncached so that the join with the table reuses the deduplication shuffle.
        self.table.upsert(
            cleaning.enrich(cleaning.latest_candles(raw_candles)), replaces=is_newer
        )

    def result(self) -> DataFrame:
        return self.table.read()


class Ticker(StreamJob):
    """Maintains each product's latest candle and a summary of the trailing 24-hour window.

    A product's latest timestamp never decreases, so a candle that has left the window is never needed
    again. The remaining candles are stored in ``recent``, which is the job's only state. Each batch
    writes only the products that it changes.
    """

    _SCHEMA = """
        product string NOT NULL, last_timestamp bigint, last_close double,
        high_24h double, low_24h double, volume_24h double, change_24h_pct double,
        recent array<struct<timestamp: bigint, seq: bigint, open: double, high: double, low: double,
                            close: double, volume: double>>
    """

    def __init__(self, spark: SparkSession, folder: str, shards: int = 1):
        super().__init__(spark, folder)
        layout = Layout(period=None, shards=shards)
        self.table = ParquetTable(
            spark, f"{folder}/ticker", self._SCHEMA, ["product"], layout
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.recover()
        fields = ["timestamp", "seq", *OHLCV]
        incoming = cleaning.valid_candles(batch).select("product", *fields)
        stored = self.table.read(self.table.partitions_of(incoming))
        stored = stored.join(
            incoming.select("product").distinct(), "product", "left_semi"
        )

        candles = stored.select("product", F.inline("recent")).unionByName(incoming)
        last_timestamps = candles.groupBy("product").agg(
            F.max("timestamp").alias("last_timestamp")
        )
        joined = salted_join(candles, last_timestamps, ["product"], "seq")
        updated = (
            keep_last(
                joined.filter(F.col("timestamp") > F.col("last_timestamp") - DAY),
                CANDLE_KEY,
                "seq",
            )
            .groupBy("product", "last_timestamp")
            .agg(
                *ohlcv_aggregates(),
                F.sort_array(F.collect_list(F.struct(*fields))).alias("recent"),
            )
            .withColumn("change_24h_pct", prices.price_change_pct())
            .withColumnsRenamed(
                {name: f"{name}_24h" for name in ("high", "low", "volume")}
            )
            .withColumnRenamed("close", "last_close")
        )
        self.table.replace(stored, updated)

    def result(self) -> DataFrame:
        return self.table.read().drop("recent")


class FeedHealth(StreamJob):
    """Tracks throughput and rejected rows in one-hour windows that slide every 15 minutes.

    The state grows by only 96 windows a day, so there is no watermark and late rows are always counted.
    """

    output_mode = "update"
    usual_partitions = 2
    _SCHEMA = "timestamp bigint NOT NULL, fetched bigint, rejected bigint, newest_timestamp bigint"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = ParquetTable(
            spark, f"{folder}/windows", self._SCHEMA, ["timestamp"]
        )

    def prepare(self, raw_candles: DataFrame) -> DataFrame:
        metrics = alias_columns(
            fetched=F.count("*"),
            rejected=F.count("reason"),
            newest_timestamp=F.max("timestamp"),
        )
        return (
            cleaning.validate(raw_candles)
            .groupBy(F.window("fetched_at", "1 hour", "15 minutes"))
            .agg(*metrics)
            .withColumn(
                "timestamp",
                floor_div(times.to_micros(F.col("window.start")), MICROS_PER_SECOND),
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.table.upsert(batch)

    def result(self) -> DataFrame:
        window_start, reject_share = alias_columns(
            window_start=times.from_seconds(F.col("timestamp")),
            reject_share=F.col("rejected") / F.col("fetched"),
        )
        return self.table.read().select(
            window_start, "fetched", "rejected", reject_share, "newest_timestamp"
        )


class TrendReport(StreamJob):
    """Maintains the cumulative price change per candle, recomputing it after late arrivals or corrections.

    A batch recomputes each of its products from the week of that product's earliest incoming candle and
    writes only the changed rows. Stored weekly ``subtotals`` provide the initial cumulative values.
    """

    _SCHEMA = """
        product string NOT NULL, timestamp bigint NOT NULL, seq bigint NOT NULL,
        price_change_pct double, cumulative_change double
    """

    def __init__(self, spark: SparkSession, folder: str, layout: Layout = Layout()):
        super().__init__(spark, folder)
        self.table = ParquetTable(
            spark, f"{folder}/trend", self._SCHEMA, CANDLE_KEY, layout
        )
        subtotals_schema = f"product string, timestamp bigint, {SUBTOTAL_SCHEMA}"
        self.subtotals = ParquetTable(
            spark, f"{folder}/subtotals", subtotals_schema, CANDLE_KEY, layout.coarser()
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.recover()
        self.subtotals.recover()
        incoming = cleaning.clean(batch).select(*CANDLE_KEY, "seq", "price_change_pct")
        week = floor_to(F.col("timestamp"), WEEK)
        is_affected = F.col("timestamp") >= F.col("since")

        def filter_to_batch_products(df: DataFrame, condition: Column) -> DataFrame:
            return salted_semi_join(
                df, start_weeks, ["product"], "timestamp", condition
            )

        with cached(
            incoming.groupBy("product").agg(F.min(week).alias("since"))
        ) as start_weeks:
            (earliest,) = start_weeks.agg(F.min("since")).first()
            if earliest is None:
                return
            stored = filter_to_batch_products(
                self.table.read(self.table.partitions(start=earliest)), is_affected
            )
            subtotals = self.subtotals.read()
            with cached(
                keep_last(
                    stored.select(*incoming.columns).union(incoming), CANDLE_KEY, "seq"
                )
            ) as latest:
                updated = with_cumulative_change(
                    latest, earlier=filter_to_batch_products(subtotals, ~is_affected)
                )
                new_subtotals = change_subtotals(
                    latest, week.alias("week")
                ).withColumnRenamed("week", "timestamp")
                run_concurrently(
                    self.spark,
                    lambda: self.table.replace(stored, updated),
                    lambda: self.subtotals.replace(
                        filter_to_batch_products(subtotals, is_affected), new_subtotals
                    ),
                )

    def result(self) -> DataFrame:
        return self.table.read().drop("seq")
