"""Load candles from recorded API responses and saved archives."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickwork.config import HOUR
from wickwork.functions.validation import reject_reason
from wickwork.operators.frames import alias_columns, salted_join, union_all
from wickwork.plans.loads import LoadResult, load_raw
from wickwork.runtime import cached, run_concurrently, empty_frame
from wickwork.schemas import CANDLES_SCHEMA
from wickwork.sources import archives
from wickwork.sources.candle_table import CandleTable
from wickwork.sources.folders import Location, save_output
from wickwork.sources.responses import (
    REQUEST_KEY,
    failed_responses,
    parse_responses,
    response_candles,
)


class CandleTables:
    """A collection of candle tables under one folder, one per granularity."""

    _PREFIX = "granularity="

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)

    def __getitem__(self, granularity: int) -> CandleTable:
        return CandleTable(
            self.spark,
            (self.folder / f"{self._PREFIX}{granularity}").path,
            granularity=granularity,
        )

    def read(self) -> DataFrame:
        """Return the union of all tables, with a leading ``granularity`` column."""
        empty_df = empty_frame(
            self.spark, StructType.fromDDL(f"granularity int, {CANDLES_SCHEMA}")
        )
        granularities = [
            int(name.removeprefix(self._PREFIX)) for name in self.folder.names()
        ]
        dfs = (
            self[granularity].read().withColumn("granularity", F.lit(granularity))
            for granularity in granularities
        )
        return union_all([empty_df, *dfs])


def load_responses(
    tables: CandleTables, responses: DataFrame, output: str
) -> dict[int, LoadResult]:
    """Load recorded responses into the table for their granularity and save failed ones under ``output``.

    An exchange supports only a few granularities, so collecting them to the driver is safe.
    """
    with cached(parse_responses(responses).drop("body")) as parsed:
        save_output(failed_responses(parsed), f"{output}/failed_responses")
        granularities_df = parsed.filter("usable").select("granularity").distinct()
        granularities = [row.granularity for row in granularities_df.collect()]

        def load_table(granularity: int) -> LoadResult:
            return load_raw(
                tables[granularity],
                response_candles(parsed.filter(F.col("granularity") == granularity)),
            )

        results = run_concurrently(
            tables.spark,
            *(partial(load_table, granularity) for granularity in granularities),
        )
    return dict(zip(granularities, results))


def archive_responses(
    responses: DataFrame, products: DataFrame, output: str, granularity: int = HOUR
) -> DataFrame:
    """Archive the latest usable response to each request for ``products``, without validating its candles.

    Writes ``archive``, ``requests`` and ``failed_requests`` under ``output``. A request that succeeded
    with an empty result does not count as failed. Returns the counts per product.
    """
    product_ids = products.select("product")
    matching_responses = responses.filter(F.col("granularity") == granularity)
    usable_response_id = F.when(F.col("usable"), F.col("response_id"))
    latest_responses = (
        parse_responses(
            salted_join(
                matching_responses, product_ids, ["product"], "response_id", "left_semi"
            )
        )
        .groupBy(*REQUEST_KEY)
        .agg(
            *alias_columns(
                response_id=F.max(usable_response_id),
                elements=F.max_by("elements", usable_response_id),
            )
        )
        .withColumn("failed", F.col("response_id").isNull())
    )
    with cached(latest_responses):
        archives.write_archive_lines(latest_responses, f"{output}/archive")
        requests = save_output(latest_responses.drop("elements"), f"{output}/requests")
    save_output(
        requests.filter("failed").select(*REQUEST_KEY), f"{output}/failed_requests"
    )
    archived = archives.read_archive_lines(responses.sparkSession, f"{output}/archive")
    return (
        union_all(
            [
                product_ids,
                requests.select("product", "failed"),
                archived.select("product", "pos"),
            ]
        )
        .groupBy("product")
        .agg(
            *alias_columns(
                n_requests=F.count("failed"),
                n_failed_requests=F.count_if("failed"),
                n_fetched=F.count("pos"),
            )
        )
    )


def replay_archives(
    table: CandleTable, raw_archives: DataFrame, output: str
) -> LoadResult:
    """Upsert the valid candles from all readable archives and list unreadable archives under ``output``."""
    with cached(archives.parse_archives(raw_archives)) as parsed:
        save_output(
            archives.unreadable_archives(parsed), f"{output}/unreadable_archives"
        )
        return load_raw(table, archives.archive_candles(parsed))


def replay_archives_strictly(
    table: CandleTable, raw_archives: DataFrame, output: str
) -> DataFrame:
    """Load or reject each archive as a whole, and return the statuses, also saved under ``output``.

    An archive is rejected as ``unreadable`` if it cannot be parsed, or as ``malformed`` if it contains
    a malformed candle. Candles that only fail a value check are skipped as usual.
    """
    with cached(archives.parse_archives(raw_archives)) as parsed:
        raw = archives.archive_candles(parsed).select(
            "archive_id", "product", "seq", "candle"
        )
        with cached(raw):
            archive_statuses = save_output(
                _classify_archives(parsed, raw), f"{output}/verdicts"
            )
            accepted = archive_statuses.filter(F.col("status") == "loaded")
            load_raw(table, raw.join(accepted, "archive_id", "left_semi"))
    return archive_statuses


def _classify_archives(parsed: DataFrame, raw: DataFrame) -> DataFrame:
    reason = F.col("reason")
    is_readable = F.col("readable")
    reasons = raw.select(
        "archive_id", F.coalesce(reject_reason(), F.lit("valid")).alias("reason")
    )
    counts = (
        union_all([parsed.select("archive_id", is_readable), reasons])
        .groupBy("archive_id")
        .agg(
            *alias_columns(
                readable=F.bool_or(is_readable),
                n_fetched=F.count(reason),
                n_malformed=F.count_if(reason == "malformed"),
                n_valid=F.count_if(reason == "valid"),
            )
        )
    )
    failure_status = F.when(~is_readable, "unreadable").when(
        F.col("n_malformed") > 0, "malformed"
    )
    return counts.select(
        "archive_id",
        *alias_columns(
            status=failure_status.otherwise("loaded"),
            n_fetched=F.when(is_readable, F.col("n_fetched")),
            n_malformed=F.when(is_readable, F.col("n_malformed")),
            n_loaded=F.when(failure_status.isNull(), F.col("n_valid")).otherwise(0),
        ),
    )
