"""Fetch candles from an exchange's HTTP API in parallel time slices."""

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.config import HOUR, WEEK, LoadDefaults
from wickwork.functions import times
from wickwork.operators.frames import alias_columns
from wickwork.sources.exchange_client import ATTEMPT_COLUMNS, ExchangeClient
from wickwork.sources.feeds import CandleSource, in_range, slice_ranges
from wickwork.sources.folders import generate_run_name, save_output
from wickwork.sources.responses import (
    REQUEST_KEY,
    parse_responses,
    response_candles,
    with_requested_range,
)


class FetchError(RuntimeError):
    """Raised when no attempt returns a usable response for a requested slice."""


@dataclass(frozen=True)
class ExchangeSource(CandleSource):
    """A candle source backed by an exchange API that returns up to ``candles_per_call`` candles per response.

    Requests run on the executors, and every attempt is persisted under ``landing`` before processing,
    so downstream stages never repeat a request and always see the same responses.
    ``connections`` sets the number of tasks, which caps concurrent requests. By default, a load ends at
    the current time and backfills ``history`` seconds for products that are new to the table.
    """

    client: ExchangeClient
    landing: str
    granularity: int = HOUR
    candles_per_call: int = 300
    connections: int = 8
    history: int = WEEK

    def defaults(self) -> LoadDefaults:
        now = int(time.time())
        return LoadDefaults(start=now - self.history, end=now)

    def products(self) -> DataFrame:
        raise ValueError("name the products to fetch from an exchange")

    def record(self, ranges: DataFrame) -> DataFrame:
        """Request every slice of each range, then persist and return all attempts, including failures."""
        requests = slice_ranges(
            ranges, self.granularity * self.candles_per_call
        ).select(
            "product",
            *alias_columns(
                range_start=times.format_iso_timestamp(
                    times.from_seconds(F.col("slice_start"))
                ),
                range_end=times.format_iso_timestamp(
                    times.from_seconds(F.col("slice_end"))
                ),
                granularity=F.lit(self.granularity),
            ),
        )
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in ATTEMPT_COLUMNS.items()
        )
        attempts = (
            requests.repartition(self.connections, "product", "range_start")
            .mapInPandas(self.client.call_all, schema)
            .select(F.monotonically_increasing_id().alias("response_id"), "*")
        )
        return save_output(attempts, f"{self.landing}/{generate_run_name()}")

    def fetch(self, ranges: DataFrame) -> DataFrame:
        """Fetch the raw candles for all ranges. Raise :class:`FetchError` rather than treat a failed slice as empty.

        Candles outside their requested slice are dropped, and their counts per product are written to
        ``_outside_slice`` in the landing folder.
        """
        parsed = parse_responses(self.record(ranges))
        last_attempt = F.max_by(
            F.struct("usable", "outcome", "http_status"), "response_id"
        ).alias("ending")
        failed_request = (
            parsed.groupBy(*REQUEST_KEY)
            .agg(last_attempt)
            .where(~F.col("ending.usable"))
            .first()
        )
        if failed_request:
            raise FetchError(
                f"no usable answer for {failed_request.asDict(recursive=True)}; see {self.landing}"
            )
        candles = response_candles(with_requested_range(parsed), "start", "end")
        in_slice = in_range(F.col("start"), F.col("end"))
        counts = candles.groupBy("product").agg(
            *alias_columns(received=F.count("*"), outside_slice=F.count_if(~in_slice))
        )
        save_output(
            counts.where("outside_slice > 0"),
            f"{self.landing}/_outside_slice/{generate_run_name()}",
        )
        return candles.where(in_slice)
