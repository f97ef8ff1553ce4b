"""Fetch URLs on the executors with throttling and retries, recording every response as a row."""

import json
import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from itertools import batched
from time import monotonic, sleep
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Responses are flushed to Spark after this many requests, which bounds memory use per task.
REQUESTS_PER_BATCH = 256

Response = tuple[int | None, str | None]


def http_get(request: dict, timeout: float) -> Response:
    """Fetch the request's ``url`` and return its status and body, or ``(None, None)`` if there is no response.

    URLs come from feed content, so non-HTTP(S) schemes such as ``file:`` are never opened.
    """
    try:
        if urlsplit(request["url"]).scheme not in ("http", "https"):
            return None, None
        try:
            response = urlopen(
                Request(request["url"], headers={"Accept": "application/json"}),
                timeout=timeout,
            )
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, HTTPException, ValueError):
        return None, None


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def parse_json_object(body: str | None) -> dict | None:
    """Parse the body into a dictionary, or return None unless it is exactly one complete JSON object."""
    try:
        value = json.loads(body or "", parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def is_final(status: int | None, body: str | None) -> bool:
    """Return whether to stop retrying: a 200 with a valid JSON object, or a client error other than 429."""
    if status != 200:
        return status is not None and 400 <= status < 500 and status != 429
    return parse_json_object(body) is not None


@dataclass(frozen=True)
class Client:
    """An HTTP client with retries, exponential backoff and throttling.

    Attributes:
        attempts: maximum attempts per URL.
        first_wait: initial backoff in seconds. It doubles with each retry, and is doubled again for a 429.
        delay: seconds that a connection pauses after each URL.
        timeout: seconds to wait for a response.
        connections: maximum concurrent requests across the cluster.
        get: performs one attempt. Receives the request's columns, including ``url`` and ``attempt``.
        is_final: decides from the status and body whether to stop retrying.
    """

    attempts: int = 3
    first_wait: float = 1.0
    delay: float = 0.1
    timeout: float = 30.0
    connections: int = 50
    get: Callable[[dict, float], Response] = http_get
    is_final: Callable[[int | None, str | None], bool] = is_final

    def __post_init__(self):
        if (
            min(self.attempts, self.connections) < 1
            or min(self.first_wait, self.delay, self.timeout) < 0
        ):
            raise ValueError(
                "attempts and connections must be positive, and times must not be negative"
            )

    def try_until_final(self, request: dict) -> list[dict]:
        """Send a request with retries and return one row per attempt, numbered from ``last_attempt + 1``."""
        attempt_rows = []
        for attempt_index in range(self.attempts):
            attempt = {
                **request,
                "attempt": request["last_attempt"] + attempt_index + 1,
            }
            start_time = monotonic()
            status, body = self.get(attempt, self.timeout)
            elapsed_ms = int(1000 * (monotonic() - start_time))
            now = datetime.now(UTC).replace(tzinfo=None)
            attempt_rows.append(
                {
                    **attempt,
                    "status": status,
                    "fetched_at": now,
                    "elapsed_ms": elapsed_ms,
                    "body": body,
                }
            )
            if self.is_final(status, body) or attempt_index + 1 == self.attempts:
                break
            sleep(self.first_wait * 2 ** (attempt_index + (status == 429)))
        if self.delay:
            sleep(self.delay)
        return attempt_rows

    def fetch(self, requests_df: DataFrame, ddl: str) -> DataFrame:
        """Fetch every request in ``requests_df``, returning one row per attempt with the schema ``ddl``.

        Every action on the result repeats the requests, so write it to storage before using it. If an
        executor is lost, only its own requests are repeated.
        """
        num_partitions = min(
            self.connections, requests_df.sparkSession.sparkContext.defaultParallelism
        )
        schema = StructType.fromDDL(ddl)
        fetch_partition = partial(
            self._fetch_partition,
            schema=to_arrow_schema(schema),
            threads=self.connections // num_partitions,
        )
        return requests_df.repartition(num_partitions, "url").mapInArrow(
            fetch_partition, schema
        )

    def _fetch_partition(
        self, batches: Iterator[pa.RecordBatch], schema: pa.Schema, threads: int
    ) -> Iterator[pa.RecordBatch]:
        requests = (request for batch in batches for request in batch.to_pylist())
        with ThreadPoolExecutor(threads) as pool:
            for request_batch in batched(requests, REQUESTS_PER_BATCH):
                rows = [
                    row
                    for attempt_rows in pool.map(self.try_until_final, request_batch)
                    for row in attempt_rows
                ]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
