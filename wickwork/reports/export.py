"""Write each report to its own named folder and read it back."""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.operators.frames import alias_columns, union_all
from wickwork.operators.series import BLOCK_COLUMN, PRODUCT_HISTORY
from wickwork.reports import series
from wickwork.runtime import cached, run_concurrently, empty_frame
from wickwork.schemas import CANDLE_KEY

log = logging.getLogger(__name__)

REPORT_KEY = ("product", "datetime")


@dataclass(frozen=True)
class Report:
    """A report's value columns (primary metric last) and the transform that adds them to enriched candles.

    ``orders_partitions`` means the transform range-partitions its output, so only a sort within partitions
    is needed. Other transforms are row-wise and use only the report's own ``values``, so they run after the sort.
    """

    values: tuple[str, ...]
    derive: Callable[[DataFrame], DataFrame] = lambda candles: candles
    orders_partitions: bool = False

    def of(self, candles: DataFrame) -> DataFrame:
        return self.derive(candles).select(*REPORT_KEY, *self.values)


REPORTS = {
    "hourly_volume": Report(("volume",)),
    "avg_price": Report(("avg_price",)),
    "price_volatility": Report(
        ("high", "low", "spread", "mid_price", "spread_pct"), series.with_spread
    ),
    "price_change_trends": Report(
        ("price_change_pct", "cumulative_change"),
        partial(series.with_cumulative_change, in_ranges=True),
        orders_partitions=True,
    ),
}
REPORT_SETS = {
    "required": ("hourly_volume", "avg_price"),
    "additional": ("price_volatility", "price_change_trends"),
    "all": tuple(REPORTS),
}

# By default, Spark trims whitespace, which is significant in some product ids, and
# writes timestamps with only millisecond precision.
FILE_FORMATS = {
    "parquet": {},
    "json": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "quoteAll": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


@dataclass(frozen=True)
class Export:
    """An export of one report to ``<folder>/<report>``, overwriting any existing output."""

    report: str
    folder: str
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        _validate_choice("report", self.report, REPORTS)
        _validate_choice("file format", self.file_format, FILE_FORMATS)

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{self.report}"
        options = FILE_FORMATS[self.file_format]
        report_df = df.select(*REPORT_KEY, *REPORTS[self.report].values)
        report_df.write.save(
            path,
            self.file_format,
            "overwrite",
            timestampNTZFormat=_TIME_FORMAT,
            **options,
        )
        log.info("wrote the report %s", path)
        written_df = report_df.sparkSession.read.load(
            path, self.file_format, report_df.schema, mode="FAILFAST", **options
        )
        # The CSV reader turns empty strings into nulls; restore them, since a product is never null.
        return written_df.fillna({"product": ""})


def build_exports(
    report_set: str, folder: str, file_format: str = "parquet"
) -> list[Export]:
    _validate_choice("report set", report_set, REPORT_SETS)
    return [Export(report, folder, file_format) for report in REPORT_SETS[report_set]]


def write_exports(candles: DataFrame, exports: Sequence[Export]) -> list[DataFrame]:
    """Write reports sorted by product and time, and return them as read back from the output files.

    All reports have the same rows in the same order, so they share one shuffle and one sort.
    If there are no candles, nothing is written and empty DataFrames are returned.
    """
    spark = candles.sparkSession
    reports = [REPORTS[export.report] for export in exports]
    if not reports:
        return []

    sorted_df = _sort_for_export(candles, reports)
    should_cache = len(exports) > 1
    with cached(sorted_df) if should_cache else nullcontext():
        # count() populates the cache first; otherwise the writers would race to compute the same rows.
        has_rows = should_cache and sorted_df.count() > 0
        if not has_rows and candles.isEmpty():
            log.warning("there are no candles, so no report is written")
            return [empty_frame(spark, report.of(candles).schema) for report in reports]
        report_dfs = [
            sorted_df if report.orders_partitions else report.derive(sorted_df)
            for report in reports
        ]
        return run_concurrently(
            spark,
            *(partial(export.write, df) for export, df in zip(exports, report_dfs)),
        )


def _sort_for_export(candles: DataFrame, reports: Sequence[Report]) -> DataFrame:
    """Return the columns that ``reports`` need, sorted by product and time."""
    if transforms := [
        report.derive for report in dict.fromkeys(reports) if report.orders_partitions
    ]:
        partitioned_df = reduce(
            lambda df, transform: transform(df),
            transforms,
            PRODUCT_HISTORY.split(candles),
        )
        # The running total already outputs rows in this order, so Spark skips the redundant sort.
        sorted_df = partitioned_df.sortWithinPartitions(
            "product", BLOCK_COLUMN, "timestamp"
        )
    else:
        sorted_df = candles.orderBy(*CANDLE_KEY)
    value_cols = {name for report in reports for name in report.values}
    return sorted_df.select(
        *REPORT_KEY, *(name for name in sorted_df.columns if name in value_cols)
    )


def export_reports(
    candles: DataFrame,
    folder: str,
    report_set: str = "all",
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Write a report set under ``folder`` and return the reports as read back, keyed by name."""
    exports = build_exports(report_set, folder, file_format)
    return dict(zip(REPORT_SETS[report_set], write_exports(candles, exports)))


def join_reports(reports: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Combine ``columns`` from reports read back from Parquet into one row per candle.

    A time just below a whole second rounds up to it, so two candles can share a ``datetime``. All
    reports are written in the same order, so row position is used as the tiebreaker.
    """
    file_count = sum(len(df.inputFiles()) for df in reports)
    file_number = F.substring_index(
        F.substring_index("_metadata.file_name", "-", 2), "-", -1
    ).cast("long")
    row_position = (
        F.shiftleft(file_number, 40) + F.col("_metadata.row_index")
        if file_count
        else F.lit(0)
    )
    positions = {
        name: F.when(F.col(name).isNotNull(), F.col("place")) for name in columns
    }
    first, last = (
        F.struct(*(agg(name, positions[name]).alias(name) for name in columns))
        for agg in (F.min_by, F.max_by)
    )
    return (
        union_all(df.withColumn("place", row_position) for df in reports)
        # A candle's rows are in different reports, so map-side aggregation would only make them wider.
        # One partition per file keeps the data per task from growing with the table.
        .repartition(max(file_count, 1), *REPORT_KEY)
        .groupBy(*REPORT_KEY)
        .agg(
            F.slice(F.array(first, last), 1, F.count(columns[0]).cast("int")).alias(
                "candles"
            )
        )
        .select(*REPORT_KEY, F.inline("candles"))
    )


def export_and_summarise(
    candles: DataFrame, folder: str, formats: Mapping[str, str]
) -> DataFrame:
    """Write each report set in its format to ``<folder>/<set>``, and summarise the files per product."""
    planned_exports = [
        (report_set, export)
        for report_set, file_format in formats.items()
        for export in build_exports(report_set, f"{folder}/{report_set}", file_format)
    ]
    written_dfs = write_exports(candles, [export for _, export in planned_exports])
    report_values = union_all(
        df.select(
            *REPORT_KEY,
            *alias_columns(
                report_set=F.lit(report_set),
                report=F.lit(export.report),
                value=F.col(df.columns[-1]),
            ),
        )
        for (report_set, export), df in zip(planned_exports, written_dfs)
    )
    return report_values.groupBy("report_set", "report", "product").agg(
        *alias_columns(
            n_rows=F.count("*"),
            first_datetime=F.min("datetime"),
            last_datetime=F.max("datetime"),
            min_value=F.min("value"),
            max_value=F.max("value"),
        )
    )


def _validate_choice(label: str, choice: str, choices: Mapping) -> None:
    if choice not in choices:
        raise ValueError(f"unknown {label} {choice!r}; choose from {list(choices)}")
