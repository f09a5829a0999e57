"""Streaming ingestion and parsing of exchange responses."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickwork.functions import json_text
from wickwork.operators import cleaning
from wickwork.operators.frames import alias_columns
from wickwork.runtime import cached, run_concurrently, empty_frame
from wickwork.schemas import CANDLE_COLUMNS
from wickwork.sources.folders import Location, save_output
from wickwork.sources.responses import (
    failed_responses,
    parse_responses,
    response_candles,
)
from wickwork.streaming.job import StreamJob


class ResponseIngest(StreamJob):
    """Routes responses to ``clean``, ``quarantine`` and ``failed``, with one ``ledger`` row per response.

    Each output is partitioned by batch ID, so a retried batch overwrites its own partition.
    """

    _LEDGER = """
        response_id bigint, product string, outcome string,
        fetched bigint, kept bigint, skipped bigint
    """

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lineage_columns = ["response_id", "pos", "granularity"]
        reason = F.col("reason")
        with cached(parse_responses(batch)) as parsed, cached(
            response_candles(parsed)
        ) as elements:
            validated = cleaning.validate(elements)
            counts = validated.groupBy("response_id").agg(
                *alias_columns(
                    fetched=F.count("*"),
                    kept=F.count("timestamp"),
                    skipped=F.count(reason),
                )
            )
            element = json_text.element_to_json(F.col("element")).alias("element")
            outcomes = parsed.select("response_id", "product", "outcome")
            outputs = {
                "clean": cleaning.enrich(cleaning.valid_candles(elements)).select(
                    *lineage_columns, *CANDLE_COLUMNS
                ),
                "quarantine": validated.filter(reason.isNotNull()).select(
                    *lineage_columns, "product", element, reason
                ),
                "failed": failed_responses(parsed),
                "ledger": outcomes.join(counts, "response_id", "left").fillna(0),
            }
            writes = (
                partial(save_output, df, f"{self.folder}/{name}/batch={batch_id}")
                for name, df in outputs.items()
            )
            run_concurrently(self.spark, *writes)

    def result(self) -> DataFrame:
        ledger = Location(self.spark, f"{self.folder}/ledger")
        schema = StructType.fromDDL(self._LEDGER)
        if not ledger.exists():
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(ledger.path).select(*schema.names)
