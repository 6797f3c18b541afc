"""Fetching requests from the market-data service as a distributed job.

A table of requests becomes a table of responses, one row per request, failures kept
as rows (status, error) so that a run never stops on one bad request and the failures
can be audited.  Requests are spread over ``partitions`` tasks; each task paces itself
to ``rate_per_task`` requests per second, so the overall rate is bounded by
``partitions * rate_per_task``.

The transport is injected: :class:`HttpTransport` calls the service over HTTPS with a
key read from an environment variable on the executor (never stored in a column).
Because a retried task repeats its requests, callers write the responses once (see
:func:`finlake.sources.files.write_archive`) and read them back, so a recomputed plan
never fetches again.  Plans take any function from requests to responses: the service
(:func:`from_service`) or an archive of earlier responses (:func:`from_archive`).
"""

from __future__ import annotations

import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.feeds import FEEDS
from finlake.operators.requests import request_params

RESPONSE_DDL = (
    "request_key STRING, feed STRING, symbol STRING, year INT, quarter INT, period STRING, "
    "status INT, body STRING, error STRING, fetched_at TIMESTAMP_NTZ"
)


@dataclass(frozen=True)
class HttpTransport:
    """GET ``base_url + feed path`` with the request's parameters and the API key taken
    from the environment variable ``key_env`` of the executor."""

    base_url: str
    key_env: str
    timeout: float = 30.0

    def __call__(self, feed: str, params: dict[str, str]) -> tuple[int, str | None, str | None]:
        query = dict(params)
        key = os.environ.get(self.key_env)
        if key:
            query["apikey"] = key
        url = f"{self.base_url.rstrip('/')}{FEEDS[feed].path}?{urllib.parse.urlencode(query)}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8"), None
        except urllib.error.HTTPError as exc:
            return exc.code, None, str(exc.reason)
        except Exception as exc:
            return 0, None, f"{type(exc).__name__}: {exc}"


def fetch_responses(requests: DataFrame, transport, partitions: int = 8,
                    rate_per_task: float = 1.0) -> DataFrame:
    """Fetch every request (``request_key, feed, symbol, year, quarter, period, params``).

    Output: one row per request with ``status, body, error, fetched_at``.
    """
    cols = ["request_key", "feed", "symbol", "year", "quarter", "period", "params"]
    min_gap = 1.0 / rate_per_task if rate_per_task > 0 else 0.0

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = 0.0
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                wait = last + min_gap - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                last = time.monotonic()
                params = dict(row.params) if row.params is not None else {}
                status, body, error = transport(row.feed, params)
                out.append((row.request_key, row.feed, row.symbol,
                            None if pd.isna(row.year) else int(row.year),
                            None if pd.isna(row.quarter) else int(row.quarter), row.period,
                            int(status), body, error, pd.Timestamp.utcnow().tz_localize(None)))
            yield pd.DataFrame(out, columns=["request_key", "feed", "symbol", "year", "quarter",
                                             "period", "status", "body", "error", "fetched_at"])

    spread = requests.select(*cols).repartition(partitions, "request_key")
    return spread.mapInPandas(fetch, RESPONSE_DDL)


def as_archive_rows(responses: DataFrame, batch_id: int, first_id: int = 0) -> DataFrame:
    """Fetched responses shaped like the response archive.

    Response ids start at ``first_id``, which should follow the last one stored, and have gaps.
    They are assigned when the batch is written, once.
    """
    return responses.select(
        (F.lit(first_id).cast("bigint") + F.monotonically_increasing_id()).alias("response_id"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        "feed", "symbol", "year", "quarter", "period", "request_key", "status", "body", "error",
        "fetched_at")


def from_service(transport, partitions: int = 8, rate_per_task: float = 1.0
                 ) -> Callable[[DataFrame], DataFrame]:
    """Answers planned requests (``request_key, feed, symbol, year, quarter, period``) by fetching them."""
    def fetch(requests: DataFrame) -> DataFrame:
        params = request_params(requests).select("request_key", "params")
        return fetch_responses(requests.join(params, "request_key"), transport, partitions, rate_per_task)

    return fetch


def from_archive(archive: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Answers planned requests from archived responses, without fetching.

    A request gets every response of its feed, symbol and period, whatever year it was for.
    """
    def find(requests: DataFrame) -> DataFrame:
        asked = requests.select("feed", "symbol", "period").distinct()
        same = [archive[c].eqNullSafe(asked[c]) for c in asked.columns]
        return archive.join(asked, same, "left_semi")

    return find
