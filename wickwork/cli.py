"""Load candles, write reports and query the table from the command line."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork import catalog
from wickwork.config import HOUR
from wickwork.plans.loads import LoadResult
from wickwork.plans.run import run
from wickwork.reports.export import FILE_FORMATS, REPORT_SETS
from wickwork.reports.lookups import query_candles
from wickwork.runtime import scratch_scope, session_builder
from wickwork.schemas import RAW_CANDLES_SCHEMA
from wickwork.sources.candle_table import CandleTable
from wickwork.sources.exchange import ExchangeSource
from wickwork.sources.exchange_client import ExchangeClient
from wickwork.sources.feeds import FeedSource
from wickwork.sources.folders import STRICT_READ_OPTIONS
from wickwork.sources.tables import Layout


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        _list_queries()
        return
    if options.command == "run" and not (
        options.feed or options.exchange or options.skip_load
    ):
        parser.error("run needs --feed, --exchange or --skip-load")
    if options.command == "run" and options.exchange and not options.products:
        parser.error("--exchange needs --products")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wickwork").setLevel(logging.INFO)
    with scratch_scope():
        options.action(
            SparkSession.getActiveSession() or session_builder().getOrCreate(), options
        )


def _build_parser() -> argparse.ArgumentParser:
    table_parser = argparse.ArgumentParser(add_help=False)
    table_parser.add_argument(
        "folder", help="holds the table in candles/, and reports/ and responses/"
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save", metavar="PATH", help="write the whole result as Parquet"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show otherwise"
    )

    parser = argparse.ArgumentParser(prog="wickwork", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    run_parser = subparsers.add_parser(
        "run", parents=[table_parser], help="load new candles, then write reports"
    )
    source_group = run_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--feed", metavar="PATH", help="landed raw candles, as Parquet"
    )
    source_group.add_argument(
        "--exchange", metavar="URL", help="base address of the exchange's API"
    )
    run_parser.add_argument(
        "--connections", type=int, default=8, help="calls to the exchange at a time"
    )
    run_parser.add_argument(
        "--granularity",
        type=int,
        default=HOUR,
        help="candle width in seconds; one per table",
    )
    run_parser.add_argument(
        "--products", nargs="+", metavar="ID", help="all of a feed's, if left out"
    )
    run_parser.add_argument("--start", help="ISO-8601; overrides the resume points")
    run_parser.add_argument("--end", help="ISO-8601, inclusive")
    run_parser.add_argument(
        "--full-refresh", action="store_true", help="ignore the resume points"
    )
    run_parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed candle"
    )
    run_parser.add_argument(
        "--period",
        choices=("day", "month"),
        default="month",
        help="a new table's partitions",
    )
    run_parser.add_argument(
        "--shards", type=int, default=1, help="a new table's partitions per period"
    )
    run_parser.add_argument("--report-set", choices=REPORT_SETS, default="all")
    run_parser.add_argument("--file-format", choices=FILE_FORMATS, default="parquet")
    run_parser.add_argument("--skip-load", action="store_true")
    run_parser.add_argument("--skip-reports", action="store_true")
    run_parser.set_defaults(action=_handle_run)

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[table_parser, output_parser],
        help="run SQL on the table, named candles",
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(action=_handle_sql)

    query_parser = subparsers.add_parser(
        "query", parents=[output_parser], help="run a ready-made query"
    )
    query_parser.add_argument(
        "name",
        choices=catalog.all_queries(),
        metavar="name",
        help="see the list command",
    )
    query_parser.add_argument("data", help="a market data folder")
    query_parser.set_defaults(action=_handle_query)

    subparsers.add_parser("list", help="describe the ready-made queries")
    return parser


def _handle_run(spark: SparkSession, options: argparse.Namespace) -> None:
    source = None
    if options.feed:
        raw_candles = (
            spark.read.schema(RAW_CANDLES_SCHEMA)
            .options(**STRICT_READ_OPTIONS)
            .parquet(options.feed)
        )
        source = FeedSource(raw_candles, options.granularity)
    elif options.exchange:
        client = ExchangeClient(options.exchange)
        landing_path = f"{options.folder}/responses"
        source = ExchangeSource(
            client, landing_path, options.granularity, connections=options.connections
        )
    layout = Layout(options.period, options.shards)
    result = run(
        CandleTable(
            spark, f"{options.folder}/candles", layout, source and source.granularity
        ),
        source,
        f"{options.folder}/reports",
        products=options.products,
        start=options.start,
        end=options.end,
        full_refresh=options.full_refresh,
        strict=options.strict,
        report_set=options.report_set,
        file_format=options.file_format,
        skip_load=options.skip_load,
        skip_reports=options.skip_reports,
    )
    if result.load:
        _show_load_counts(result.load)


def _show_load_counts(load: LoadResult) -> None:
    """Print the load totals and per-product counts, sorted by skipped candles in descending order."""
    print(
        f"fetched {load.fetched}, skipped {load.fetched - load.transformed}, loaded {load.loaded}"
    )
    load.products.drop("transformed").orderBy(
        F.desc("skipped"), F.desc("loaded"), "product"
    ).show(truncate=False)
    print(f"all products are listed in {load.path}")


def _handle_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    candles = CandleTable(spark, f"{options.folder}/candles").read()
    _save_or_show(query_candles(candles, options.statement), options)


def _handle_query(spark: SparkSession, options: argparse.Namespace) -> None:
    _save_or_show(catalog.all_queries()[options.name](spark, options.data), options)


def _save_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.rows, truncate=False)


def _list_queries() -> None:
    for area in catalog.AREAS:
        print(f"{area}:")
        for name, query in catalog.queries_of(area).items():
            print(f"  {name:29}{inspect.getdoc(query).splitlines()[0]}")
