"""The candle table and the queries shared by all loads."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.config import HOUR
from wickwork.operators.frames import alias_columns
from wickwork.schemas import CANDLE_KEY, CANDLES_SCHEMA
from wickwork.sources.tables import WriteLabel, Layout, ParquetTable


def product_totals(candles: DataFrame) -> DataFrame:
    """Return the candle count and the first and last timestamp for each product."""
    return candles.groupBy("product").agg(
        *alias_columns(
            n_candles=F.count("*"),
            first_timestamp=F.min("timestamp"),
            last_timestamp=F.max("timestamp"),
        )
    )


def select_candles(
    candles: DataFrame,
    products: Sequence[str] | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Filter candles by product and inclusive time range. Filters set to ``None`` are skipped."""
    if products is not None:
        candles = candles.filter(F.col("product").isin(list(products)))
    if start is not None:
        candles = candles.filter(F.col("timestamp") >= start)
    if end is not None:
        candles = candles.filter(F.col("timestamp") <= end)
    return candles


class CandleTable(ParquetTable):
    """A table of enriched, non-null candles at a single granularity, keyed by product and timestamp.

    A new table records its ``granularity`` in seconds (one hour by default) and rejects any other.
    Streaming writes may also store a ``seq`` value with each row, which is dropped on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout = Layout(),
        granularity: int | None = None,
        **options,
    ):
        settings = {"granularity": granularity or HOUR}
        super().__init__(
            spark,
            path,
            f"{CANDLES_SCHEMA}, seq bigint",
            CANDLE_KEY,
            layout,
            settings,
            **options,
        )
        self.granularity: int = self.settings["granularity"]
        self.require_granularity(granularity or self.granularity)

    def require_granularity(self, granularity: int) -> None:
        if granularity != self.granularity:
            raise ValueError(
                f"{self.folder.path} holds {self.granularity} s candles, not {granularity} s"
            )

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        return super().read(partitions).drop("seq")

    def append(self, rows: DataFrame, label: WriteLabel = None) -> None:
        super().append(_with_seq(rows), label)

    def upsert(
        self,
        rows: DataFrame,
        label: WriteLabel = None,
        replaces: Callable[[Column, Column], Column] | None = None,
    ) -> None:
        super().upsert(_with_seq(rows), label, replaces or _values_differ)

    def select(
        self,
        products: Sequence[str] | None = None,
        start: int | None = None,
        end: int | None = None,
    ) -> DataFrame:
        """Apply :func:`select_candles` to the table, pruning partitions outside the time range."""
        return select_candles(
            self.read(self.partitions(start, end)), products, start, end
        )

    def totals(self) -> DataFrame:
        return product_totals(self.read())


def _with_seq(df: DataFrame) -> DataFrame:
    return df if "seq" in df.columns else df.withColumn("seq", F.lit(None))


def _values_differ(new: Column, old: Column) -> Column:
    return new.dropFields("seq") != old.dropFields("seq")
