"""Streaming jobs over individual trades. Each job deduplicates redelivered trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.config import DAY, HOUR, MICROS_PER_SECOND, MINUTE
from wickwork.functions import times
from wickwork.functions.numbers import floor_div
from wickwork.operators import bars, cleaning
from wickwork.operators.frames import (
    SMALL_SALT_COUNT,
    keep_first,
    alias_columns,
    salted_semi_join,
    salted_join,
    union_all,
)
from wickwork.operators.series import SeriesSpec, collapse_runs, running_max
from wickwork.runtime import cached, run_concurrently
from wickwork.schemas import CANDLE_KEY
from wickwork.sources.folders import save_output
from wickwork.sources.tables import Layout, ParquetTable
from wickwork.streaming.job import StreamJob

_DAILY_LAYOUT = Layout("day")


class TradeLog(ParquetTable):
    """A deduplicated log of all valid trades, partitioned using the ``timestamp`` of each trade's hour.

    Unlike a watermark, it detects duplicates after any delay. A duplicate has the same trade and receive
    times as the original, so only files that overlap the batch on both are read.
    """

    _SCHEMA = """
        product string NOT NULL, timestamp bigint NOT NULL, trade_id bigint NOT NULL,
        micros bigint, received bigint, price double, quantity double, batch_id bigint
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout = _DAILY_LAYOUT):
        super().__init__(spark, path, self._SCHEMA, [*CANDLE_KEY, "trade_id"], layout)

    def admit(self, trades: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the valid trades not seen in any earlier batch."""
        self.recover()
        derived_columns = {
            "timestamp": bars.trade_bucket(HOUR),
            "received": times.to_micros(F.col("received_at")),
            "batch_id": F.lit(batch_id),
        }
        incoming = (
            bars.filter_valid_trades(trades)
            .withColumns(derived_columns)
            .select(*self.schema.names)
        )
        bounds = incoming.agg(
            F.collect_set(self.layout.partition()), F.min("received"), F.max("received")
        )
        partitions, earliest, latest = bounds.first()
        stored = self.read(partitions).filter(
            F.col("received").between(earliest, latest)
        )
        self.append(incoming.distinct().join(stored, "trade_id", "left_anti"), batch_id)
        return self.read(partitions).filter(F.col("batch_id") == batch_id)


def restore_input_columns(logged_trades: DataFrame) -> DataFrame:
    """Convert logged trades back to the input schema for side outputs."""
    timestamps = alias_columns(
        traded_at=times.from_micros(F.col("micros")),
        received_at=times.from_micros(F.col("received")),
    )
    return logged_trades.select("trade_id", "product", *timestamps, "price", "quantity")


class LiveCandles(StreamJob):
    """Aggregates trades, arriving in any order, into candles. Open candles are stored and updated incrementally.

    A trade received more than ``grace_period`` seconds after the end of its candle is written to ``late``.
    Every other logged trade is included in a candle.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        granularity: int = HOUR,
        grace_period: int = HOUR,
        layout: Layout = _DAILY_LAYOUT,
    ):
        super().__init__(spark, folder)
        self.granularity = granularity
        self.grace = grace_period
        self.log = TradeLog(spark, f"{folder}/trades", layout)
        self.table = ParquetTable(
            spark, f"{folder}/candles", bars.PARTIAL_CANDLES_SCHEMA, CANDLE_KEY, layout
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        trades = self.log.admit(batch, batch_id)
        deadline = (
            bars.trade_bucket(self.granularity) + self.granularity + self.grace
        ) * MICROS_PER_SECOND
        is_late = F.col("received") > deadline
        run_concurrently(
            self.spark,
            lambda: self._grow(
                bars.trades_to_partials(trades.filter(~is_late), self.granularity),
                batch_id,
            ),
            lambda: save_output(
                restore_input_columns(trades.filter(is_late)),
                f"{self.folder}/late/batch={batch_id}",
            ),
        )

    def _grow(self, partials: DataFrame, batch_id: int) -> None:
        self.table.recover()
        key = list(CANDLE_KEY)
        stored = self.table.read(self.table.partitions_of(partials)).join(
            partials.select(key).distinct(), key, "left_semi"
        )
        self.table.replace(
            stored, bars.merge_partials(stored.unionByName(partials)), batch_id
        )

    def result(self) -> DataFrame:
        return bars.finalize_partials(self.table.read())


class TradingSessions(StreamJob):
    """Groups trades into sessions separated by more than ``session_gap`` seconds of inactivity.

    A late trade may merge two sessions. Sessions are partitioned by end time. A batch recomputes only
    those within the gap of the time range of their product's new trades, and writes those that change.
    """

    _SCHEMA = """
        product string NOT NULL, first bigint NOT NULL, last bigint NOT NULL, timestamp bigint,
        n_trades bigint, volume double, low double, high double
    """
    _MERGE = {
        "first": F.min,
        "last": F.max,
        "n_trades": F.sum,
        "volume": F.sum,
        "low": F.min,
        "high": F.max,
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        session_gap: int = 5 * MINUTE,
        layout: Layout = _DAILY_LAYOUT,
    ):
        super().__init__(spark, folder)
        self.silence_micros = session_gap * MICROS_PER_SECOND
        self.log = TradeLog(spark, f"{folder}/trades", layout)
        self.table = ParquetTable(
            spark,
            f"{folder}/sessions",
            self._SCHEMA,
            ["product", "first", "last"],
            layout,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.recover()
        trades = self.log.admit(batch, batch_id)
        (earliest,) = trades.agg(F.min("micros")).first()
        if earliest is None:
            return
        # Pre-aggregate by time bucket: trades in a bucket as wide as the session gap always share a session.
        bucket = floor_div(F.col("micros"), self.silence_micros).alias("slot")
        new_partials = trades.groupBy("product", bucket).agg(
            *alias_columns(
                first=F.min("micros"),
                last=F.max("micros"),
                n_trades=F.count("*"),
                volume=F.sum("quantity"),
                low=F.min("price"),
                high=F.max("price"),
            )
        )
        bounds = alias_columns(
            since=F.min("micros") - self.silence_micros,
            until=F.max("micros") + self.silence_micros,
        )
        overlaps = (F.col("last") >= F.col("since")) & (
            F.col("first") <= F.col("until")
        )
        recent = self.table.read(
            self.table.partitions(
                start=(earliest - self.silence_micros) // MICROS_PER_SECOND
            )
        )
        affected = salted_semi_join(
            recent,
            trades.groupBy("product").agg(*bounds),
            ["product"],
            "first",
            overlaps,
        )
        partials = union_all([affected, new_partials]).select("product", *self._MERGE)
        self.table.replace(affected, self._joined(partials), batch_id)

    def _joined(self, partials: DataFrame) -> DataFrame:
        """Merge partial sessions. They may be nested, so each is compared with the latest preceding end time."""
        series = SeriesSpec(("product",), ("first",), DAY * MICROS_PER_SECOND)
        with_max_end = running_max(series.split(partials), series, last=F.col("last"))
        sessions = collapse_runs(
            with_max_end,
            SeriesSpec(series.keys, ("first", "last"), series.span),
            lambda previous: F.col("first") - previous("last") <= self.silence_micros,
            self._MERGE,
        )
        return sessions.withColumn(
            "timestamp", floor_div(F.col("last"), MICROS_PER_SECOND)
        )

    def result(self) -> DataFrame:
        trade_times = (
            times.from_micros(F.col(name)).alias(f"{name}_trade")
            for name in ("first", "last")
        )
        return self.table.read().select(
            "product", *trade_times, "n_trades", "volume", "low", "high"
        )


class TradeRangeCheck(StreamJob):
    """Flags trades priced outside the low-high band of the first complete version of their hourly candle.

    Both sides of the join are stored in tables, so either may arrive first and with any delay. A batch
    checks its own trades and rechecks earlier ones only where it changes the band, which may also
    retract flags.
    """

    _BANDS = "product string NOT NULL, timestamp bigint NOT NULL, seq bigint, low double, high double"
    _BAND_COLUMNS = (*CANDLE_KEY, "seq", "low", "high")

    def __init__(
        self, spark: SparkSession, folder: str, layout: Layout = _DAILY_LAYOUT
    ):
        super().__init__(spark, folder)
        self.log = TradeLog(spark, f"{folder}/trades", layout)
        bands_schema = f"{self._BANDS}, set_by bigint"
        self.bands = ParquetTable(
            spark, f"{folder}/bands", bands_schema, CANDLE_KEY, layout.coarser()
        )
        flags_schema = f"{self._BANDS}, trade_id bigint NOT NULL, price double"
        self.flags = ParquetTable(
            spark, f"{folder}/flags", flags_schema, ["trade_id"], layout
        )

    def prepare(self, trades: DataFrame, raw_candles: DataFrame) -> DataFrame:
        timestamp = F.col("timestamp")
        is_complete = (
            times.to_micros(F.col("fetched_at"))
            >= (timestamp + HOUR) * MICROS_PER_SECOND
        )
        bands = cleaning.valid_candles(raw_candles).filter(
            (F.col("ts") % HOUR == 0) & is_complete
        )
        hourly_trades = bars.filter_valid_trades(trades).withColumn(
            "timestamp", bars.trade_bucket(HOUR)
        )
        return union_all([hourly_trades, bands.select(*self._BAND_COLUMNS)])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        key = list(CANDLE_KEY)
        is_trade = F.col("trade_id").isNotNull()
        incoming_bands = keep_first(
            batch.filter(~is_trade).select(*self._BAND_COLUMNS), key, "seq"
        )
        incoming_bands = incoming_bands.withColumn("set_by", F.lit(batch_id))
        # Filters are not pushed down to a batch's files, so cache it to avoid rereading and revalidating both streams.
        with cached(batch):
            # Materialize the cache first, or the two writers would race to compute the same rows.
            batch.count()
            trades, _ = run_concurrently(
                self.spark,
                lambda: self.log.admit(batch.filter(is_trade), batch_id),
                lambda: self.bands.upsert(
                    incoming_bands, batch_id, lambda new, old: new["seq"] < old["seq"]
                ),
            )
            bands = self.bands.read(self.bands.partitions_of(batch))
            matched_bands = bands.join(
                batch.filter(is_trade).select(key).distinct(), key, "left_semi"
            )
            with cached(bands.filter(F.col("set_by") == batch_id)) as changed_bands:
                self._flag(trades, matched_bands, changed_bands, batch_id)

    def _flag(
        self,
        trades: DataFrame,
        matched_bands: DataFrame,
        changed_bands: DataFrame,
        batch_id: int,
    ) -> None:
        """Check new ``trades`` against ``matched_bands``, and recheck earlier trades against ``changed_bands``."""
        self.flags.recover()
        key = list(CANDLE_KEY)
        partitions = self.log.partitions_of(changed_bands)
        pairs = (trades, matched_bands), (
            self.log.read(partitions).filter(F.col("batch_id") < batch_id),
            changed_bands,
        )
        joined = union_all(
            salted_join(*pair, key, "trade_id", salts=SMALL_SALT_COUNT)
            for pair in pairs
        )
        out_of_range = joined.filter(
            ~F.col("price").between(F.col("low"), F.col("high"))
        )
        stale_flags = salted_join(
            self.flags.read(partitions),
            changed_bands,
            key,
            "trade_id",
            "left_semi",
            SMALL_SALT_COUNT,
        )
        self.flags.replace(stale_flags, out_of_range, batch_id)

    def result(self) -> DataFrame:
        return self.flags.read().select(
            "trade_id", "product", "price", "seq", "low", "high"
        )
