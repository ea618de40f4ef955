"""Catalog service clients that call the live HTTP API or replay recorded responses."""

from dataclasses import dataclass
from http import HTTPStatus
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgate.operators.rows import keep_max_per_key, join_lookup
from tickgate.sources.web import HttpClient

STATUS_PATH = "/v1/system/status"


class CatalogService(Protocol):
    """Handles requests that have a ``kind``, ``subject``, ``path`` and optional ``body``."""

    def status(self) -> int | None:
        """Return the HTTP status of the health check, or None if the connection fails."""

    def exchange(self, requests: DataFrame) -> DataFrame:
        """Return the requests with each response's ``http_status`` and ``payload`` added."""


@dataclass(frozen=True)
class HttpCatalogService:
    """HTTP client for the live catalog service."""

    web: HttpClient

    def status(self) -> int | None:
        return self.web.ask(STATUS_PATH)[0]

    def exchange(self, requests: DataFrame) -> DataFrame:
        return self.web.exchange(requests)


@dataclass(frozen=True)
class RecordedCatalogService:
    """Returns the latest recorded response to each request, or 404. Always reports healthy."""

    replies: DataFrame

    def status(self) -> int | None:
        return HTTPStatus.OK.value

    def exchange(self, requests: DataFrame) -> DataFrame:
        operation = (
            F.when(F.col("body").isNull(), "get")
            .when(F.col("kind") == "result", "post")
            .otherwise("create")
        )
        join_keys = {
            "request_kind": F.concat_ws("_", operation, "kind"),
            "entity_name": F.col("subject"),
        }
        latest_responses = keep_max_per_key(
            self.replies, list(join_keys), ["response_id"]
        )
        joined = join_lookup(
            requests.withColumns(join_keys), latest_responses, list(join_keys)
        )
        not_found = F.when(F.col("response_id").isNull(), HTTPStatus.NOT_FOUND.value)
        status = not_found.otherwise(F.col("http_status")).alias("http_status")
        return joined.select(*requests.columns, status, "payload")
