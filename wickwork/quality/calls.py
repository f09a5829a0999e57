"""Summarise exchange API call outcomes and find time ranges to retry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.operators.frames import alias_columns
from wickwork.operators.ranges import uncovered_ranges
from wickwork.sources.responses import (
    REQUEST_KEY,
    parse_responses,
    with_requested_range,
)


def summarise_call_outcomes(responses: DataFrame) -> DataFrame:
    """Count attempts by outcome, requests recovered by a retry and requests that never succeeded, per product."""
    outcome = F.col("outcome")
    first_usable = F.col("first_usable")
    attempt_counts = {
        "n_attempts": F.count("*"),
        "n_usable": F.count_if("usable"),
        "n_no_answer": F.count_if(outcome == "no_answer"),
        "n_http_error": F.count_if(outcome == "http_error"),
        "n_bad_body": F.count_if(outcome == "bad_body"),
        "n_empty": F.count_if(F.array_size("elements") == 0),
    }
    request_stats = (
        parse_responses(responses)
        .groupBy(*REQUEST_KEY)
        .agg(
            *alias_columns(
                **attempt_counts,
                first_attempt=F.min("response_id"),
                first_usable=F.min(F.when(F.col("usable"), F.col("response_id"))),
            )
        )
    )
    return request_stats.groupBy("product").agg(
        *(F.sum(name).alias(name) for name in attempt_counts),
        *alias_columns(
            n_requests=F.count("*"),
            n_recovered=F.count_if(first_usable > F.col("first_attempt")),
            n_lost=F.count_if(first_usable.isNull()),
        ),
    )


def find_retry_ranges(responses: DataFrame) -> DataFrame:
    """Return the time ranges requested by failed calls and not covered by any successful call."""
    keys = ["product", "granularity"]
    requested_ranges = with_requested_range(parse_responses(responses)).select(
        *keys, "usable", "start", "end"
    )
    retry_ranges = uncovered_ranges(requested_ranges, keys, covers=F.col("usable"))
    return retry_ranges.withColumnsRenamed(
        {"start": "first_second", "end": "last_second"}
    )
