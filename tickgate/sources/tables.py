"""Parquet tables with idempotent writes.

Each write is a named *load* that goes to a new numbered partition directory. A load is committed
once Spark writes its ``_SUCCESS`` marker. Partial writes are therefore never visible, retries are
skipped by load name, and files are never modified or deleted. A table supports only one writer at
a time.

Streaming jobs write a small load per micro-batch. Consecutive loads are copied into *rollups*, and
those into larger rollups, so the number of directories scanned grows only logarithmically.
"""

import itertools
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickgate.operators.rows import keep_max_per_key, join_lookup, empty_dataframe
from tickgate.sources.files import Folder

# Plain Parquet readers skip this underscore-prefixed directory, so they see no duplicate rows.
_ROLLUP_DIR = "_rolled/"


class TargetTable(Protocol):
    """The table interface used by jobs, backed by either Parquet files or a database."""

    def append(self, df: DataFrame, load_name: str | None = None) -> str: ...

    def replace(self, df: DataFrame, load_name: str | None = None) -> str: ...

    def has(self, load_name: str) -> bool: ...

    def read(self) -> DataFrame: ...


def resolve_load_name(name: str | None) -> str:
    """Validate a load name, or generate one for a write that will not be retried."""
    if name is None:
        return uuid.uuid4().hex
    if not re.fullmatch(r"[A-Za-z0-9_-]{1,128}", name):
        raise ValueError(
            f"A load's name has only letters, digits, '_' and '-', not {name!r}"
        )
    return name


class _Load(NamedTuple):
    """A single load, or a rollup of the loads numbered ``int(name)`` through ``number``."""

    number: int
    kind: str
    name: str

    @classmethod
    def parse(cls, path: str) -> "_Load":
        number, kind, name = (
            path.partition("load=")[2].removesuffix("/_SUCCESS").split(".")
        )
        return cls(int(number), kind, name)

    @property
    def first(self) -> int:
        return int(self.name) if self.kind == "roll" else self.number

    @property
    def parent(self) -> str:
        return _ROLLUP_DIR if self.kind == "roll" else ""

    @property
    def folder(self) -> str:
        return f"{self.parent}load={self.number:010d}.{self.kind}.{self.name}"

    @property
    def adds(self) -> bool:
        return self.kind in ("append", "roll")


class Table:
    """A Parquet table that supports appends and full overwrites."""

    # Roll up once ROLL_AFTER directories share a tier, unless one has reached LARGE_BYTES.
    ROLL_AFTER = 8
    LARGE_BYTES = 1 << 30

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.partition_by = tuple(partition_by)
        self._schema_with_load = f"{schema}, load string"

    def append(self, df: DataFrame, load_name: str | None = None) -> str:
        """Append ``df`` unless the load is already committed. Return the load name."""
        return self._write(df, "append", resolve_load_name(load_name))

    def replace(self, df: DataFrame, load_name: str | None = None) -> str:
        """Overwrite the table unless the load is already committed. Return the load name."""
        return self._write(df, "replace", resolve_load_name(load_name))

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return any(self._newest_first())

    def has(self, load_name: str) -> bool:
        """Return whether the given load has been committed."""
        return bool(self._completed(load_name))

    def loads(self) -> list[str]:
        """List committed load names, oldest first, excluding compactions as they add no data."""
        return [load.name for load in self._completed() if load.kind != "compact"]

    def read(self, before: str | None = None, where: Column | None = None) -> DataFrame:
        """Read the table, or the snapshot preceding load ``before`` if that load is committed."""
        return self._merged(self._current(before), where)

    def read_load(self, load_name: str) -> DataFrame:
        """Read the rows written by a single load."""
        return self._scan(self._completed(load_name)).drop("load")

    def read_loads(self, prefix: str) -> DataFrame:
        """Read the rows written by loads whose names start with ``prefix``."""
        return self._scan(self._completed(f"{resolve_load_name(prefix)}*")).drop("load")

    def read_groups(self, changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read the rows whose ``keys`` match a row in ``changes_df``.

        These are the rows an incremental job must reprocess. Only the partitions present in
        ``changes_df`` are scanned, so a group must not span partitions.
        """
        df = self.read(where=self.partitions_of(changes_df))
        return join_lookup(df, changes_df.select(*keys).distinct(), keys, "left_semi")

    def partitions_of(self, df: DataFrame) -> Column:
        """Build a partition-pruning predicate that covers the rows in ``df``."""
        condition = F.lit(True)
        for name in self.partition_by:
            # Compare as strings because very old dates don't round-trip through Python.
            partition_col = F.col(name).cast("string")
            partition_values = (
                self._placed(df).select(partition_col).distinct().collect()
            )
            condition &= partition_col.isin([value for (value,) in partition_values])
        return condition

    def compact(self) -> None:
        """Rewrite the table into a single directory so that reads open fewer files."""
        self._write(self.read(), "compact", resolve_load_name(None))

    def superseded(self) -> list[str]:
        """List directories that :meth:`read` no longer needs, for cleanup by a retention policy.

        Their ``_SUCCESS`` markers must be retained for as long as their loads might be retried.
        """
        active = self._current()
        eligible = [
            load
            for load in self._attempts()
            if active and load.number <= active[-1].number
        ]
        return [self.folder / load.folder for load in eligible if load not in active]

    def _write(self, df: DataFrame, kind: str, load_name: str) -> str:
        if not self.has(load_name):
            load_number = (
                max((load.number for load in self._attempts()), default=-1) + 1
            )
            if kind == "append" and load_number >= self.ROLL_AFTER:
                self._roll_up()
            self._save(df, _Load(load_number, kind, load_name))
        return load_name

    def _save(self, df: DataFrame, load: _Load) -> None:
        df = self._placed(df).select(*self.schema.names).to(self.schema)
        if self.partition_by or load.kind == "roll":
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            self.folder / load.folder, partitionBy=list(self.partition_by) or None
        )

    def _roll_up(self) -> None:
        """Merge the newest directories while enough of them are small and in the same tier."""

        def get_tier(load: _Load) -> int:
            load_count = load.number - load.first + 1
            return next(n for n in itertools.count() if self.ROLL_AFTER**n > load_count)

        while active := self._current():
            candidates = itertools.takewhile(
                lambda load: load.adds
                and get_tier(load) <= get_tier(active[-1])
                and self.folder.size(load.folder) < self.LARGE_BYTES,
                reversed(active),
            )
            source_loads = sorted(candidates)
            if len(source_loads) < self.ROLL_AFTER:
                return
            rollup = _Load(source_loads[-1].number, "roll", str(source_loads[0].first))
            # An interrupted rollup still occupies its path; the next load's rollup supersedes it.
            if self.folder.holds(rollup.folder):
                return
            self._save(self._merged(source_loads), rollup)

    def _attempts(self) -> list[_Load]:
        paths = self.folder.find("load=*") + self.folder.find(f"{_ROLLUP_DIR}load=*")
        return [_Load.parse(path) for path in paths]

    def _completed(self, pattern: str = "*") -> list[_Load]:
        return [
            _Load.parse(marker)
            for marker in self.folder.find(f"load=*.{pattern}/_SUCCESS")
        ]

    def _newest_first(self, end: float = float("inf")) -> Iterator[_Load]:
        """Yield the widest committed loads or rollups before ``end``, skipping those they cover."""
        for load in sorted(
            self._attempts(), key=lambda load: (-load.number, load.first)
        ):
            if load.number < end and self.folder.holds(f"{load.folder}/_SUCCESS"):
                end = load.first
                yield load

    def _current(self, before: str | None = None) -> list[_Load]:
        """Return the latest overwrite or compaction and all subsequent appends."""
        end = [load.number for load in self._completed(before)] if before else []
        active: list[_Load] = []
        for load in self._newest_first(*end):
            active.append(load)
            if not load.adds:
                break
        return active[::-1]

    def _placed(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with its partition columns. Subclasses override this to derive them."""
        return df

    def _merged(self, loads: Sequence[_Load], where: Column | None = None) -> DataFrame:
        """Merge consecutive loads into a single DataFrame."""
        return self._scan(loads, where).drop("load")

    def _scan(self, loads: Sequence[_Load], where: Column | None = None) -> DataFrame:
        scans = [
            self.spark.read.schema(self._schema_with_load)
            .option("basePath", self.folder / parent)
            .parquet(
                *[self.folder / load.folder for load in loads if load.parent == parent]
            )
            .select(*self.schema.names, "load")
            for parent in sorted({load.parent for load in loads})
        ]
        df = reduce(
            DataFrame.union,
            scans or [empty_dataframe(self.spark, self._schema_with_load)],
        )
        return df if where is None else df.filter(where)


class KeyedTable(Table):
    """A merge-on-read table with one row per non-null key, updated by upserts.

    An upsert writes only the incoming rows. Reads deduplicate on ``keys`` by highest ``version``
    columns, then by latest load. Rollups deduplicate the same way and have no size limit.

    ``part`` is a non-null integer partition expression that read filters may reference. Filters
    run before deduplication, so one that matches any row of a key must also match its current row.
    """

    LARGE_BYTES = float("inf")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        version: Sequence[str] = (),
        part: Column | None = None,
    ):
        layout = (schema, []) if part is None else (f"{schema}, part bigint", ["part"])
        super().__init__(spark, path, *layout)
        self.keys = list(keys)
        self.version = list(version)
        self.part = part

    def upsert(self, df: DataFrame, load_name: str | None = None) -> str:
        """Upsert ``df``, which must have unique keys, unless the load is already committed."""
        return self.append(df, load_name)

    def _placed(self, df: DataFrame) -> DataFrame:
        return (
            df if self.part is None else df.withColumn("part", self.part.cast("bigint"))
        )

    def _merged(self, loads: Sequence[_Load], where: Column | None = None) -> DataFrame:
        if len(loads) <= 1:
            df = self._scan(loads, where)
        elif self.version:
            df = keep_max_per_key(
                self._scan(loads, where), self.keys, [*self.version, "load"]
            )
        else:
            # The first load is usually by far the largest; use an anti join to avoid shuffling it.
            df = changes_df = self._scan(loads[1:], where)
            if len(loads) > 2:
                df = keep_max_per_key(changes_df, self.keys, ["load"])
            unchanged_df = self._scan(loads[:1], where).join(
                changes_df, self.keys, "left_anti"
            )
            df = df.unionByName(unchanged_df)
        return df.drop("load", *self.partition_by)
