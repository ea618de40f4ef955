"""A landing directory for a file stream, with support for replaying a table into it."""

import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgate.operators.rows import empty_dataframe, ensure_parallelism
from tickgate.sources.files import Folder
from tickgate.sources.tables import resolve_load_name


class Inbox:
    """A landing directory of Parquet deliveries, each committed atomically.

    Like streaming checkpoints, this requires a file system with atomic directory renames.
    ``options`` are passed to the file stream, e.g. ``maxBytesPerTrigger`` to cap micro-batch size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.options = dict(options or {})

    def deliveries(self) -> int:
        """Return the number of committed deliveries."""
        delivery_dirs = self.folder.find("delivery.*")
        return int(delivery_dirs[-1].split(".")[1]) + 1 if delivery_dirs else 0

    def has(self, load_name: str) -> bool:
        """Return whether the load has been committed."""
        return bool(self.folder.find(f"delivery.*.{resolve_load_name(load_name)}"))

    def deliver(self, df: DataFrame, load_name: str | None = None) -> DataFrame:
        """Write ``df`` unless this load is already committed, and return the load's rows."""
        load_name = resolve_load_name(load_name)
        delivery_dir = next(iter(self.folder.find(f"delivery.*.{load_name}")), None)
        if delivery_dir is None:
            staging_dir = f"_unfinished.{uuid.uuid4().hex}"
            df.write.parquet(self.folder / staging_dir)
            delivery_dir = self._reveal(staging_dir, load_name)
        return self.spark.read.schema(self.schema).parquet(self.folder / delivery_dir)

    def play(self, df: DataFrame, position: Column, num_slices: int) -> Iterator[str]:
        """Replay the slices defined by :func:`split_in_arrival_order`, one per iteration.

        All slices are first written in a single pass to a staging directory hidden from readers.
        """
        split_flags = [
            (position > point).cast("int")
            for point in _compute_split_points(df, position, num_slices)
        ]
        staging_dir = f"_waiting.{uuid.uuid4().hex}"
        sliced = ensure_parallelism(df).withColumn("slice", sum(split_flags, F.lit(0)))
        sliced.write.parquet(self.folder / staging_dir, partitionBy="slice")
        for slice_id in range(len(split_flags) + 1):
            if self.folder.holds(partition_dir := f"{staging_dir}/slice={slice_id}"):
                yield self._reveal(partition_dir, resolve_load_name(None))

    def read(self) -> DataFrame:
        """Read all deliveries committed so far."""
        paths = [self.folder / name for name in self.folder.find("delivery.*")]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that starts from the first delivery."""
        self.folder.create()
        reader = self.spark.readStream.schema(self.schema).options(**self.options)
        return reader.parquet(self.folder / "delivery.*")

    def _reveal(self, staging_dir: str, load_name: str) -> str:
        delivery_dir = f"delivery.{self.deliveries():010d}.{load_name}"
        self.folder.rename(staging_dir, delivery_dir)
        return delivery_dir


def split_in_arrival_order(
    df: DataFrame, position: Column, num_slices: int
) -> Iterator[DataFrame]:
    """Split ``df`` into at most ``num_slices`` similar-sized slices by a non-null numeric position.

    Every row belongs to exactly one slice, and rows with the same position share a slice.
    """
    remaining = df
    for point in _compute_split_points(df, position, num_slices):
        yield remaining.filter(position <= point)
        remaining = df.filter(position > point)
    yield remaining


def _compute_split_points(
    df: DataFrame, position: Column, num_slices: int
) -> list[float]:
    percentiles = [i / num_slices for i in range(1, num_slices)]
    points = (
        df.agg(F.percentile_approx(position, percentiles)).first()[0]
        if percentiles
        else None
    )
    return sorted(set(points or []))
