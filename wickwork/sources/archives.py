"""Archives of unvalidated candles, kept for audits and for rebuilding the table.

Two formats are read: JSON documents that map each product to its candles, and JSON Lines with one
element per line. Only JSON Lines is written, because it is splittable across tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.functions import json_text, times
from wickwork.operators.frames import evaluate_once, alias_columns
from wickwork.sources.folders import STRICT_READ_OPTIONS
from wickwork.sources.responses import decode_elements

ARCHIVE_LINES_SCHEMA = "product string, response_id bigint, pos int, element string"


def read_archive_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON documents under ``path``, one row per file, with its modification time as ``saved_at``."""
    files = spark.read.options(**STRICT_READ_OPTIONS).text(path, wholetext=True)
    return files.select(
        *alias_columns(
            archive_id=F.xxhash64("_metadata.file_path"),
            saved_at=times.from_micros(
                F.unix_micros("_metadata.file_modification_time")
            ),
            archive_json=F.col("value"),
            file=F.col("_metadata.file_path"),
        )
    )


def parse_archives(archives: DataFrame) -> DataFrame:
    """Parse each document into ``arrays``, flagging it ``readable`` if it is a single JSON object of arrays."""
    parsed = evaluate_once(
        archives, arrays=json_text.named_arrays(F.col("archive_json"))
    )
    return parsed.withColumn("readable", F.col("arrays").isNotNull()).drop(
        "archive_json"
    )


def unreadable_archives(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("readable")).drop("arrays", "readable")


def archive_candles(parsed: DataFrame) -> DataFrame:
    """Extract raw candles from readable archives; ``seq`` orders them by save time, archive id and position."""
    product_arrays = parsed.select(
        "archive_id", "saved_at", F.inline("arrays").alias("product", "elements")
    )
    return decode_elements(product_arrays).withColumn(
        "seq", F.struct("saved_at", "archive_id", "pos")
    )


def write_archive_lines(parsed_responses: DataFrame, path: str) -> None:
    """Write every response element as received to JSON Lines, overwriting any existing archive."""
    entries = F.posexplode("elements").alias("pos", "element")
    (
        parsed_responses.select("product", "response_id", entries)
        .withColumn("element", json_text.element_to_json(F.col("element")))
        .write.mode("overwrite")
        .json(path)
    )


def read_archive_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw candles from a JSON Lines archive for reloading."""
    lines = (
        spark.read.schema(ARCHIVE_LINES_SCHEMA)
        .options(mode="FAILFAST", **STRICT_READ_OPTIONS)
        .json(path)
    )
    decoded = evaluate_once(lines, candle=json_text.json_to_doubles(F.col("element")))
    return decoded.withColumn("seq", F.struct("response_id", "pos"))
