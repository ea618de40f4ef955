"""Quote service clients that call the live HTTP API or replay recorded responses.

A service maps a DataFrame of requests (``symbol``, ``parameters``) to one response per request
(``symbol``, ``http_status``, ``payload``). A null status means that no connection was made.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgate.functions.text import query_string
from tickgate.operators.rows import keep_max_per_key
from tickgate.sources.web import HttpClient

QuoteService = Callable[[DataFrame], DataFrame]

NOT_FOUND = 404


@dataclass(frozen=True)
class HttpQuoteService:
    """Calls the live service, with each request's ``parameters`` as the query string."""

    web: HttpClient

    def __call__(self, requests: DataFrame) -> DataFrame:
        separator = F.lit("&" if "?" in self.web.url else "?")
        path = F.concat(separator, query_string(F.col("parameters"))).alias("path")
        null_body = F.lit(None).cast("string").alias("body")
        return self.web.exchange(requests.select("symbol", path, null_body)).drop(
            "path", "body"
        )


@dataclass(frozen=True)
class RecordedQuoteService:
    """Returns the latest recorded response for each symbol, or 404 if there is none."""

    responses: DataFrame

    def __call__(self, requests: DataFrame) -> DataFrame:
        recorded = self.responses.withColumnRenamed("requested_symbol", "symbol")
        # Select the latest response IDs first to keep large payloads out of the aggregation.
        latest_ids = keep_max_per_key(
            recorded.select("symbol", "fetched_at", "response_id"),
            ["symbol"],
            ["fetched_at", "response_id"],
        )
        latest_responses = recorded.join(latest_ids, "response_id", "left_semi")
        status = F.when(F.col("response_id").isNull(), NOT_FOUND).otherwise(
            F.col("http_status")
        )
        return requests.join(latest_responses, "symbol", "left").select(
            "symbol", status.alias("http_status"), "payload"
        )
