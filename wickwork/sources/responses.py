"""Decode recorded exchange API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions import json_text, times
from wickwork.operators.frames import evaluate_once

HTTP_OK = 200

# These columns identify a request; all of its attempts share the same values.
REQUEST_KEY = ("product", "granularity", "range_start", "range_end")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``usable`` and ``outcome`` columns, and parse usable response bodies into ``elements``.

    A response is usable if its status is 200 and its entire body is a JSON array. The outcome is
    ``decoded`` for usable responses, and ``no_answer``, ``http_error`` or ``bad_body`` otherwise.
    """
    status = F.col("http_status")
    is_usable = F.col("elements").isNotNull()
    elements = F.when(status == HTTP_OK, json_text.array_elements(F.col("body")))
    outcome = (
        F.when(status.isNull(), "no_answer")
        .when(status != HTTP_OK, "http_error")
        .when(is_usable, "decoded")
        .otherwise("bad_body")
    )
    parsed = evaluate_once(responses, elements=elements)
    return parsed.withColumns({"usable": is_usable, "outcome": outcome})


def with_requested_range(responses: DataFrame) -> DataFrame:
    """Add the requested bounds as ``start`` and ``end`` in epoch seconds, or null if they cannot be parsed."""
    start, end = (times.parse_iso(F.col(name)) for name in ("range_start", "range_end"))
    return evaluate_once(responses, start=start, end=end)


def failed_responses(parsed: DataFrame) -> DataFrame:
    """Return the unusable responses with their status, body and outcome."""
    return parsed.filter(~F.col("usable")).drop("elements", "usable")


def decode_elements(documents: DataFrame) -> DataFrame:
    """Explode ``elements`` into rows, with each element's index in ``pos`` and its numeric values in ``candle``."""
    exploded = documents.select(
        "*", F.posexplode("elements").alias("pos", "element")
    ).drop("elements")
    return evaluate_once(
        exploded, candle=json_text.element_to_doubles(F.col("element"))
    )


def response_candles(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Extract raw candles from usable responses, passing through ``extra_columns``.

    ``seq`` orders candles by response ID, then by element position. Higher values are treated as newer.
    """
    candles = decode_elements(
        parsed.select(
            "response_id", "product", "granularity", *extra_columns, "elements"
        )
    )
    return candles.withColumn("seq", F.struct("response_id", "pos"))
