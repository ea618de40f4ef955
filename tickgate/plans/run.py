"""The run context shared by all plans: input datasets and output locations."""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgate.analytics.bars import clean_bars
from tickgate.functions.times import epoch_seconds
from tickgate.operators.rows import ensure_parallelism
from tickgate.quality.gate import QualityGate
from tickgate.schemas import PRICES
from tickgate.sources.datasets import DATASET_SCHEMAS, read_dataset
from tickgate.sources.inbox import Inbox, split_in_arrival_order
from tickgate.sources.tables import Table
from tickgate.streaming.gated_load import GatedLoad, Sink
from tickgate.streaming.jobs import StreamJob
from tickgate.workspace import new_scratch_folder

# Default number of micro-batches when replaying a recorded table as a stream.
DELIVERIES = 3

# The expression that sorts each recorded table's rows in arrival order.
_ARRIVAL_ORDER = {
    "check_outcomes": lambda: F.col("outcome_id"),
    "quote_responses": lambda: epoch_seconds(F.col("fetched_at")),
    "stocks": lambda: epoch_seconds(F.col("loaded_at")),
    # Order by partition within a batch, so that a slice ends with some partitions lagging.
    "topic_messages": lambda: F.col("batch_id") + F.atan("partition_id") / 4,
}


class PlanRun:
    """One run of a plan over a data folder. Writes to ``home``, or to a new scratch folder."""

    def __init__(self, spark: SparkSession, data_dir: str, home: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.home = home

    @cached_property
    def folder(self) -> str:
        """The output folder of this run."""
        return self.home or new_scratch_folder(self.spark, "run").path

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(self, name: str, schema: str) -> Table:
        """Return the named output table."""
        return Table(self.spark, self.path(name), schema)

    def read(self, name: str) -> DataFrame:
        """Read the named input table."""
        return read_dataset(self.spark, self.data_dir, name)

    def responses(self) -> DataFrame:
        """Read the quote responses, partitioned across cores because parsing is expensive."""
        return ensure_parallelism(self.read("quote_responses"))

    def messages(self) -> DataFrame:
        """Read the topic's messages, partitioned across cores for parallel decoding."""
        return ensure_parallelism(self.read("topic_messages"))

    def clean_bars(
        self, prices: Sequence[str] = PRICES, by_symbol: bool = False
    ) -> DataFrame:
        """Read and clean the stored bars."""
        return clean_bars(self.read("stocks"), prices, by_symbol)

    def gate(self) -> QualityGate:
        """Build the default quality gate with the data folder's allow-list."""
        return QualityGate(self.read("allowed_symbols"))

    @cached_property
    def partitions(self) -> int:
        """The number of partitions in the recorded topic."""
        return self.read("topic_messages").select("partition_id").distinct().count()

    def gated_load(
        self, sinks: Sequence[Sink], triggers: DataFrame | None = None
    ) -> GatedLoad:
        """Build a consumer of the recorded topic that applies the default quality gate."""
        return GatedLoad(
            self.spark, self.folder, self.gate(), sinks, triggers, self.partitions
        )

    def deliveries(
        self, name: str, num_slices: int = DELIVERIES
    ) -> Iterator[DataFrame]:
        """Split an input table into consecutive slices in arrival order."""
        return split_in_arrival_order(
            self.read(name), _ARRIVAL_ORDER[name](), num_slices
        )

    def play(
        self, name: str, inbox: Inbox, num_slices: int = DELIVERIES
    ) -> Iterator[str]:
        """Replay an input table into ``inbox``, one slice per iteration."""
        return inbox.play(self.read(name), _ARRIVAL_ORDER[name](), num_slices)

    def stream(self, name: str, job_factory: Callable[[DataFrame], StreamJob]) -> None:
        """Replay an input table as a stream through a job, which restarts for each slice."""
        inbox = Inbox(self.spark, self.path(name), DATASET_SCHEMAS[name])
        job = job_factory(inbox.stream())
        for _ in self.play(name, inbox):
            job.drain(self.path("checkpoint"))
