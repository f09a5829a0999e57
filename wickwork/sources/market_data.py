"""Read captured market data from a folder with one Parquet file or subfolder per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wickwork import schemas
from wickwork.operators.cleaning import enrich
from wickwork.runtime import empty_frame
from wickwork.sources.folders import STRICT_READ_OPTIONS, Location
from wickwork.sources.tables import Layout


@dataclass(frozen=True)
class MarketData:
    """Lazy access to the tables at ``<folder>/<table>.parquet``, each read with its fixed schema."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: str) -> DataFrame:
        reader = self.spark.read.schema(schema).options(**STRICT_READ_OPTIONS)
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def candle_layout(self) -> Layout:
        """Choose a partition layout based on the combined size of the stored and raw candles."""
        paths = (
            f"{self.folder}/{name}.parquet"
            for name in ("stored_candles", "raw_candles")
        )
        return Layout.for_size(sum(Location(self.spark, path).size() for path in paths))

    @property
    def raw_candles(self) -> DataFrame:
        """The unvalidated hourly feed, with one row per candle per fetch."""
        return self._read("raw_candles", schemas.RAW_CANDLES_SCHEMA)

    @property
    def stored_candles(self) -> DataFrame:
        """Valid candles from previous loads, unique by product and timestamp. Empty before the first load."""
        folder = Location(self.spark, self.folder)
        if not (folder / "stored_candles.parquet").exists() and folder.exists():
            return empty_frame(
                self.spark, StructType.fromDDL(schemas.STORED_CANDLES_SCHEMA)
            )
        return self._read("stored_candles", schemas.STORED_CANDLES_SCHEMA)

    @property
    def candles(self) -> DataFrame:
        """The stored candles, enriched to match the candle table schema."""
        return enrich(self.stored_candles).select(*schemas.CANDLE_COLUMNS)

    @property
    def products(self) -> DataFrame:
        """The configured trading pairs and their assets."""
        return self._read("products", schemas.PRODUCTS_SCHEMA)

    @property
    def api_responses(self) -> DataFrame:
        """Recorded exchange API responses, one row per attempt."""
        return self._read("api_responses", schemas.API_RESPONSES_SCHEMA)

    @property
    def raw_archives(self) -> DataFrame:
        """Archived JSON documents, each containing one fetch of multiple products."""
        return self._read("raw_archives", schemas.RAW_ARCHIVES_SCHEMA)

    @property
    def load_requests(self) -> DataFrame:
        """The raw, user-supplied arguments of each load run."""
        return self._read("load_requests", schemas.LOAD_REQUESTS_SCHEMA)

    @property
    def trades(self) -> DataFrame:
        """Individual raw trades, including redeliveries and late arrivals."""
        return self._read("trades", schemas.TRADES_SCHEMA)
