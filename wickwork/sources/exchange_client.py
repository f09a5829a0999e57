"""Exchange HTTP client that runs on executors, with timeouts and retries."""

import http.client
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote, urlencode

import pandas as pd

HttpResult = tuple[int | None, str | None]

ATTEMPT_COLUMNS = {
    "product": "string",
    "range_start": "string",
    "range_end": "string",
    "granularity": "int",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}

# No response, request timeout, rate limiting, and transient server errors.
_RETRYABLE_STATUSES = {None, 408, 429, 500, 502, 503, 504}
_CALLS_PER_BATCH = 100


def http_get(url: str, timeout: float) -> HttpResult:
    """Send a GET request and return ``(status, body)``, or ``(None, None)`` if no response is received."""
    request = urllib.request.Request(url, headers={"User-Agent": "wickwork"})
    try:
        try:
            response = urllib.request.urlopen(request, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class ExchangeClient:
    """Client for ``GET <base_url>/products/<id>/candles?start=&end=&granularity=``."""

    base_url: str
    timeout_seconds: float = 10.0
    attempts: int = 4
    backoff_seconds: float = 0.5
    transport: Callable[[str, float], HttpResult] = http_get

    def call(
        self, product: str, start: str, end: str, granularity: int
    ) -> Iterator[tuple]:
        """Request one slice and yield each attempt, retrying transient failures with exponential backoff."""
        query = urlencode({"start": start, "end": end, "granularity": granularity})
        url = f"{self.base_url.rstrip('/')}/products/{quote(product, safe='')}/candles?{query}"
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            status, body = self.transport(url, self.timeout_seconds)
            yield product, start, end, granularity, datetime.now(UTC).replace(
                tzinfo=None
            ), status, body
            is_malformed = status == http.client.OK and not _is_json_array(body)
            if status not in _RETRYABLE_STATUSES and not is_malformed:
                return

    def call_all(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Run :meth:`call` with each input row as its arguments and yield the attempts in small batches."""
        for batch in batches:
            for offset in range(0, len(batch), _CALLS_PER_BATCH):
                chunk = batch.iloc[offset : offset + _CALLS_PER_BATCH].itertuples(
                    index=False
                )
                rows = [attempt for args in chunk for attempt in self.call(*args)]
                yield pd.DataFrame(rows, columns=list(ATTEMPT_COLUMNS)).astype(
                    {"http_status": "Int32"}
                )


def _is_json_array(body: str | None) -> bool:
    try:
        return isinstance(json.loads(body or ""), list)
    except (ValueError, RecursionError):
        return False
