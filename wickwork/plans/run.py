"""End-to-end pipeline: load candles, then write reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wickwork.config import LoadDefaults
from wickwork.plans.loads import Bound, LoadResult, load
from wickwork.reports.export import build_exports, write_exports
from wickwork.sources.candle_table import CandleTable
from wickwork.sources.feeds import CandleSource, Products


@dataclass(frozen=True)
class RunResult:
    """Load counts (``None`` if the load was skipped) and the reports read back from storage."""

    load: LoadResult | None
    reports: dict[str, DataFrame]


def run(
    table: CandleTable,
    source: CandleSource | None,
    report_folder: str,
    *,
    products: Products = None,
    start: Bound = None,
    end: Bound = None,
    full_refresh: bool = False,
    strict: bool = False,
    report_set: str = "all",
    file_format: str = "parquet",
    skip_load: bool = False,
    skip_reports: bool = False,
    defaults: LoadDefaults | None = None,
) -> RunResult:
    """Update ``table`` from ``source``, then write the selected reports.

    A failed load raises, so reports are never built from a partially updated table.
    """
    exports = (
        [] if skip_reports else build_exports(report_set, report_folder, file_format)
    )
    load_result = None
    if skip_load:
        table.recover()
    elif source is None:
        raise ValueError("a source is needed unless the load is skipped")
    else:
        load_result = load(
            table, source, products, start, end, full_refresh, strict, defaults
        )
    report_dfs = write_exports(table.read(), exports)
    return RunResult(
        load_result, {export.report: df for export, df in zip(exports, report_dfs)}
    )
