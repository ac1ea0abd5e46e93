"""Fetch an extract from the live feed, distributing requests across executors."""

from __future__ import annotations

import itertools
import json
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from surveymart.schemas import FEED_PAGES
from surveymart.sources.pages import FeedRequest

# Takes query parameters and returns the body of the requested page. Runs on executors.
Fetcher = Callable[[Mapping[str, str]], str]


def make_http_fetcher(url: str, token: str, timeout_seconds: float = 60) -> Fetcher:
    """Create a fetcher for an HTTP feed with token authentication."""

    def fetch(query_params: Mapping[str, str]) -> str:
        request = urllib.request.Request(
            f"{url}?{urllib.parse.urlencode(query_params)}"
        )
        request.add_unredirected_header("Authorization", f"token {token}")
        with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
            return response.read().decode()

    return fetch


def fetch_pages(
    spark: SparkSession,
    fetch: Fetcher,
    extract_id: int,
    request: FeedRequest = FeedRequest(),
    *,
    num_tasks: int = 8,
    max_attempts: int = 5,
    initial_backoff_seconds: float = 2,
) -> DataFrame:
    """Fetch the pages of a new extract. Every evaluation calls the feed again, so write the result before using it.

    The page count is unknown in advance, so task ``i`` requests pages ``i``, ``i + num_tasks``, ... until it gets an
    empty page. Errors and non-array responses are retried with exponential backoff, and fail the job after
    ``max_attempts`` attempts.
    """
    query_params = request.parameters()
    schema = to_arrow_schema(FEED_PAGES.schema)

    def fetch_page_with_retry(page: int) -> tuple[str, int]:
        last_error: Exception | None = None
        for attempt in range(max_attempts):
            if attempt:
                time.sleep(initial_backoff_seconds * 2 ** (attempt - 1))
            try:
                body = fetch({"page": str(page), **query_params})
                records = json.loads(body)
            except (OSError, HTTPException, ValueError) as error:
                last_error = error
                continue
            if isinstance(records, list):
                return body, len(records)
            last_error = ValueError(f"expected an array but got {body}")
        raise OSError(
            f"page {page} failed {max_attempts} times: {last_error}"
        ) from last_error

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start_page in batch["id"].to_pylist():
                for page in itertools.count(start_page, num_tasks):
                    body, record_count = fetch_page_with_retry(page)
                    yield pa.record_batch(
                        [[extract_id], [page], [datetime.now()], [body]], schema=schema
                    )
                    if not record_count:
                        break

    return spark.range(0, num_tasks, numPartitions=num_tasks).mapInArrow(
        fetch_partition, FEED_PAGES.schema
    )
