"""Fetch each tracked symbol's intraday series and write the raw responses to the landing table."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgate.functions.text import is_json_object
from tickgate.functions.times import utc_now
from tickgate.ingest.quotes import response_error
from tickgate.sources.quote_service import QuoteService
from tickgate.sources.tables import Table

# Query parameters, other than the symbol, for requesting the latest five-minute bars.
REQUEST_PARAMETERS = {
    "function": "TIME_SERIES_INTRADAY",
    "interval": "5min",
    "outputsize": "compact",
    "datatype": "json",
}


def build_quote_requests(symbols: DataFrame) -> DataFrame:
    """Build one request per distinct non-null ``symbol``."""
    static_params = [
        F.lit(text) for parameter in REQUEST_PARAMETERS.items() for text in parameter
    ]
    parameters = F.create_map(*static_params, F.lit("symbol"), F.col("symbol"))
    return (
        symbols.select("symbol")
        .dropna()
        .distinct()
        .withColumn("parameters", parameters)
    )


def fetch(
    symbols: DataFrame,
    service: QuoteService,
    landing_table: Table,
    run_id: int,
    waves: int = 1,
) -> DataFrame:
    """Store one response per symbol and return the run's responses with an ``error`` column.

    Symbols already stored for this run are skipped. The rest are split into ``waves`` batches,
    each written before the next starts, so a restart repeats at most one batch of requests.
    """

    def read_run_responses() -> DataFrame:
        return landing_table.read_loads(f"run{run_id}-")

    requests = build_quote_requests(symbols)
    for batch_index in range(waves):
        fetched_symbols = read_run_responses().select(
            F.col("requested_symbol").alias("symbol")
        )
        batch_requests = requests.filter(
            F.pmod(F.xxhash64("symbol"), F.lit(waves)) == batch_index
        )
        responses = service(
            batch_requests.join(fetched_symbols, "symbol", "left_anti")
        ).select(
            F.xxhash64(F.lit(run_id).cast("bigint"), "symbol").alias("response_id"),
            F.lit(run_id).alias("run_id"),
            utc_now().alias("fetched_at"),
            F.col("symbol").alias("requested_symbol"),
            "http_status",
            "payload",
        )
        landing_table.append(responses, f"run{run_id}-{uuid.uuid4().hex}")
    return read_run_responses().withColumn(
        "error", response_error(is_json_object(F.col("payload")))
    )
