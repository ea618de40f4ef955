"""HTTP requests as a DataFrame operation. Spark builds the requests; its tasks only send them."""

import http.client
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# (url, headers, timeout, optional request body) -> (status code, response body)
Transport = Callable[[str, Mapping[str, str], float, str | None], tuple[int, str]]

TOO_MANY_REQUESTS = 429
# Responses can be large, so limit how many a task holds in memory.
RESPONSES_PER_BATCH = 100

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_request(
    url: str, headers: Mapping[str, str], timeout: float, body: str | None = None
) -> tuple[int, str]:
    """GET ``url``, or POST a JSON ``body`` to it. HTTP error statuses are returned, not raised."""
    request = urllib.request.Request(url)
    if body is not None:
        request.data = body.encode()
        request.add_header("Content-Type", "application/json")
    for name, value in headers.items():
        # Credentials must not be forwarded to another host on redirect.
        request.add_unredirected_header(name, value)
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        if body is not None and response.url != url:
            raise http.client.HTTPException("A redirect turned the POST into a GET")
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class HttpClient:
    """An HTTP client that caps concurrency at ``connections`` tasks to limit load on the service.

    ``credentials`` are sent as request headers. Rate-limited requests, server errors and connection
    failures are retried with exponential backoff. A retried Spark task resends its requests.
    """

    url: str
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)
    transport: Transport = http_request
    connections: int = 4
    timeout_seconds: float = 30.0
    attempts: int = 3
    pause_seconds: float = 1.0

    def exchange(self, requests: DataFrame) -> DataFrame:
        """Send requests and add ``http_status`` and ``payload``, both null if there is no response.

        Each request's ``path`` is appended to ``url``, and its ``body`` is null for a GET. Every
        action on the result resends the requests, so write it out before any further processing.
        """
        output_schema = f"{requests.schema.toDDL()}, http_status int, payload string"
        repartitioned_df = requests.repartition(self.connections, "path", "body")
        return repartitioned_df.mapInArrow(self._answer_all, output_schema)

    def ask(self, path: str, body: str | None = None) -> tuple[int | None, str | None]:
        """Send one request with retries and return the status and body of the last response."""
        status, payload = None, None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            try:
                status, payload = self.transport(
                    self.url + path, self.credentials, self.timeout_seconds, body
                )
            except (OSError, http.client.HTTPException):
                continue
            if status != TOO_MANY_REQUESTS and status < 500:
                break
        return status, payload

    def _answer_all(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), RESPONSES_PER_BATCH):
                chunk = batch.slice(start, RESPONSES_PER_BATCH)
                responses = map(
                    self.ask, chunk["path"].to_pylist(), chunk["body"].to_pylist()
                )
                statuses, payloads = zip(*responses)
                with_status = chunk.append_column(
                    "http_status", pa.array(statuses, pa.int32())
                )
                yield with_status.append_column(
                    "payload", pa.array(payloads, pa.string())
                )
