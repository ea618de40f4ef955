"""CLI option definitions and factories for the sources and targets they configure."""

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgate import schemas
from tickgate.catalog.registry import Catalog
from tickgate.ingest.changes import SentBars
from tickgate.ingest.producer import WITHHELD_SCHEMA
from tickgate.pipeline import Pipeline
from tickgate.plans import warehouse
from tickgate.plans.index import PLANS
from tickgate.quality.gate import QualityGate
from tickgate.quality.suites import DEFAULT_SYMBOLS
from tickgate.sources.database import Database
from tickgate.sources.datasets import read_rows
from tickgate.sources.tables import Table
from tickgate.sources.topics import Topic, open_topic
from tickgate.sources.web import HttpClient
from tickgate.store.relational import REJECTED_BAR, RelationalStore
from tickgate.streaming import arrivals, boards, monitors
from tickgate.streaming.jobs import StreamingTable, StreamJob
from tickgate.streaming.outputs import NAMESPACE

FOLLOWERS: dict[str, type[StreamingTable]] = {
    "dead-letters": arrivals.DeadLetters,
    "unique-bars": arrivals.DeduplicatedBars,
    "spike-alerts": arrivals.SpikeAlerts,
    "quote-board": boards.LatestQuotes,
    "hourly-candles": boards.HourlyCandles,
    "peak-load": monitors.PeakLoad,
    "feed-sessions": monitors.FeedSessions,
    "lateness": monitors.LatenessMonitor,
}

DERIVED_TABLES = {
    "compacted-bars": warehouse.compact_stocks,
    "keyed-bars": warehouse.upsert_bars,
    "stock-dimension": warehouse.merge_dim_stock,
    "star-schema": warehouse.build_star_schema,
    "daily-averages": warehouse.refresh_daily_analytics,
}

EXTRA_OUTPUTS = {
    "running-averages": Pipeline.running_averages,
    "latest-averages": Pipeline.latest_averages,
    "anomaly-alerts": Pipeline.anomaly_alerts,
}


def _parse_setting(text: str) -> tuple[str, str]:
    """Parse NAME=VALUE or NAME=env:VARIABLE. The latter keeps secrets off the command line."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE or NAME=env:VARIABLE")
    if not value.startswith("env:"):
        return name, value
    if (env_var := value.removeprefix("env:")) not in os.environ:
        raise argparse.ArgumentTypeError(f"the environment has no {env_var}")
    return name, os.environ[env_var]


def _parse_count(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("expected a whole number of at least 1")
    return int(text)


_SETTINGS = {
    "type": _parse_setting,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}

OPTION_GROUPS: dict[str, dict[str, dict]] = {
    "input": {
        "--input": {"required": True, "help": "the Parquet file or folder to read"}
    },
    "path": {
        "--path": {"required": True, "help": "the folder of the tables and checkpoints"}
    },
    "load": {
        "--load": {"help": "a name for this write, under which it is safe to repeat"}
    },
    "symbols": {
        "--symbols": {
            "default": ",".join(DEFAULT_SYMBOLS),
            "help": "allowed symbols, with commas",
        },
        "--symbols-table": {
            "help": "a Parquet table of allowed symbols, in place of --symbols"
        },
    },
    "service": {
        "--url": {"required": True, "help": "the service's address"},
        "--header": {
            **_SETTINGS,
            "help": "a request header; VALUE may be env:VARIABLE",
        },
        "--connections": {
            "default": 4,
            "type": _parse_count,
            "help": "the most requests at a time",
        },
    },
    "topic": {
        "--topic": {
            "help": "kafka://host:port/name or a folder; PATH/topic by default"
        },
        "--topic-option": {
            **_SETTINGS,
            "help": "an option of Spark's Kafka or file source",
        },
    },
    "changes": {
        "--changes-only": {
            "action": "store_true",
            "help": "send only new and revised bars",
        }
    },
    "store": {
        "--jdbc-url": {
            "help": "keep the bars and averages in this database instead of PATH"
        },
        "--jdbc-option": {
            **_SETTINGS,
            "help": "a JDBC property; VALUE may be env:VARIABLE",
        },
    },
    "namespace": {
        "--namespace": {
            "default": NAMESPACE,
            "help": "what precedes table names in the catalogue",
        }
    },
    "schedule": {
        "--every": {
            "help": "run without end at an interval such as '1 minute', instead of once"
        }
    },
    "consumer": {
        "--partitions": {
            "type": _parse_count,
            "help": "the topic's partitions; a batch is whole once all of them have a later one",
        },
        "--batch-by-trigger": {
            "action": "store_true",
            "help": "make a batch of whatever a trigger finds, whatever the messages' labels",
        },
        "--end-of-input": {
            "action": "store_true",
            "help": "no more messages will come for the batches so far, so judge them all",
        },
        "--also": {
            "choices": list(EXTRA_OUTPUTS),
            "action": "append",
            "default": [],
            "help": "a further table to keep; name it at every start from then on",
        },
    },
    "repair": {
        "--responses": {
            "required": True,
            "help": "the landed quote responses to refill from",
        },
        "--listings": {
            "help": "a Parquet table of further symbols that the recovery allows"
        },
    },
    "run": {
        "--run-id": {
            "required": True,
            "type": int,
            "help": "repeat an id to complete its run",
        },
        "--waves": {
            "default": 4,
            "type": _parse_count,
            "help": "in how many steps answers are landed",
        },
    },
    "follower": {"table": {"choices": list(FOLLOWERS)}},
    "derived": {"table": {"choices": list(DERIVED_TABLES)}},
    "plan": {
        "name": {
            "choices": list(PLANS),
            "metavar": "NAME",
            "help": "one of the plans below",
        },
        "--output": {
            "help": "write the result to this new folder instead of showing it"
        },
    },
}


class Options(argparse.Namespace):
    """A subcommand's parsed options and its Spark session."""

    spark: SparkSession

    def read_input(self, schema: str) -> DataFrame:
        """Read the dataset at ``--input`` with the given schema."""
        return read_rows(self.spark, self.input, schema)

    def tracked(self) -> DataFrame:
        """Return the symbols to fetch and to allow through the quality gate."""
        if self.symbols_table:
            return read_rows(self.spark, self.symbols_table, schemas.SYMBOL_SCHEMA)
        return self.spark.tvf.explode(F.split(F.lit(self.symbols), ",")).toDF("symbol")

    def service(self) -> HttpClient:
        """Return an HTTP client for the service at ``--url``."""
        return HttpClient(self.url, dict(self.header), connections=self.connections)

    def open_topic(self) -> Topic:
        """Open the topic to produce to or consume from."""
        return open_topic(
            self.spark, self.topic or f"{self.path}/topic", dict(self.topic_option)
        )

    def landing(self) -> Table:
        """Return the landing table for raw quote responses."""
        return Table(
            self.spark, f"{self.path}/quote_responses", schemas.QUOTE_RESPONSE_SCHEMA
        )

    def withheld(self) -> Table:
        """Return the error table for records the producer could not send."""
        return Table(self.spark, f"{self.path}/withheld", WITHHELD_SCHEMA)

    def memory(self) -> SentBars | None:
        """Return the producer's change detection state, or None without ``--changes-only``."""
        return (
            SentBars(self.spark, f"{self.path}/sent_bars")
            if self.changes_only
            else None
        )

    def catalog(self) -> Catalog:
        """Return the catalog of suites, test cases and results under ``--path``."""
        return Catalog(self.spark, f"{self.path}/catalog")

    def database_store(self) -> RelationalStore | None:
        """Return the relational store at ``--jdbc-url``, or None if the option is unset."""
        if not self.jdbc_url:
            return None
        database = Database(self.spark, self.jdbc_url, dict(self.jdbc_option))
        return RelationalStore(
            database, Table(self.spark, f"{self.path}/rejected", REJECTED_BAR)
        )

    def pipeline(
        self, topic: Topic | None = None, namespace: str = NAMESPACE
    ) -> Pipeline:
        """Build the pipeline with its quality gate and downstream tables."""
        gate = QualityGate(self.tracked())
        return Pipeline(
            self.spark, self.path, gate, topic, self.database_store(), namespace
        )

    def run_stream(self, job: StreamJob, checkpoint: str) -> None:
        """Run a job indefinitely at the ``--every`` interval, or until caught up if it is unset."""
        if self.every:
            job.start(checkpoint, self.every).awaitTermination()
        else:
            job.drain(checkpoint)
