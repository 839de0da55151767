"""A response source that calls a live API from the executors."""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, replace
from pyspark.sql.types import StructType

from hirelake.sources.paging import ResponseSource
from hirelake.sources.responses import CHALLENGE_KEY, PAGE_KEY

# Stay just below the job board's rate limit of 30 requests per second.
REQUESTS_PER_SECOND = 29
MAX_ATTEMPTS = 5
# A response ID is the request timestamp in microseconds, with the connection ID in its low bits.
MAX_CONNECTIONS = 1024

Download = Callable[[str], str | None]


def make_url_reader(
    headers: Mapping[str, str] | None = None, timeout: float = 30.0
) -> Download:
    """Build a function that returns a URL's response body, or None on a retryable failure."""
    request_headers = {"User-Agent": "hirelake", **(headers or {})}

    def download(url: str) -> str | None:
        try:
            try:
                response = urlopen(
                    Request(url, headers=request_headers), timeout=timeout
                )
            except HTTPError as error:
                if error.code == HTTPStatus.TOO_MANY_REQUESTS or error.code >= 500:
                    return None
                response = error
            with response:
                return response.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None

    return download


def http_source(
    download: Download | None = None,
    *,
    requests_per_second: float = REQUESTS_PER_SECOND,
    connections: int = 8,
    max_attempts: int = MAX_ATTEMPTS,
    backoff_seconds: float = 1.0,
) -> ResponseSource:
    """Build a source that fetches each request's ``url``, with ``{page}`` set to the page number.

    The rate limit is split evenly across ``connections`` tasks, and retries use exponential
    backoff. Disable speculative execution, as it would send duplicate requests.
    """
    if not 0 < connections <= MAX_CONNECTIONS:
        raise ValueError(f"connections must be from 1 to {MAX_CONNECTIONS}")
    download = download or make_url_reader()
    request_interval = connections / requests_per_second

    def is_valid_response(body: str | None) -> bool:
        try:
            document = json.loads(body or "")
        except ValueError:
            return False
        return isinstance(document, dict) and CHALLENGE_KEY not in document

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connection_id = TaskContext.get().partitionId()
        sent_at = 0
        next_request_at = 0.0
        for batch in batches:
            for index, url in enumerate(batch["url"].to_pylist()):
                for attempt in range(max_attempts):
                    time.sleep(max(next_request_at - time.monotonic(), 0.0))
                    next_request_at = time.monotonic() + request_interval
                    sent_at = max(time.time_ns() // 1000, sent_at + 1)
                    body = download(url)
                    response_id = sent_at * MAX_CONNECTIONS + connection_id
                    yield (
                        batch.slice(index, 1)
                        .append_column("response_id", pa.array([response_id]))
                        .append_column(
                            "fetched_at", pa.array([sent_at], pa.timestamp("us", "UTC"))
                        )
                        .append_column("body", pa.array([body], batch["url"].type))
                    )
                    if is_valid_response(body):
                        break
                    next_request_at += backoff_seconds * 2**attempt

    def fetch_responses(pages: DataFrame) -> DataFrame:
        url = replace("url", lit("{page}"), col("page").cast("string"))
        response_schema = StructType.fromDDL(
            "response_id bigint, fetched_at timestamp, body string"
        )
        partitioned = pages.withColumn("url", url).repartition(connections, *PAGE_KEY)
        return partitioned.mapInArrow(
            fetch_partition, StructType([*partitioned.schema, *response_schema])
        )

    return fetch_responses
