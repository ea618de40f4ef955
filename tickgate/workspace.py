"""Spark helpers for materializing results that survive executor loss and running concurrent jobs."""

import os
import re
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tickgate.sources.files import ScratchFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_folders: ContextVar[list[ScratchFolder]] = ContextVar("short_lived")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM) rather than on a cluster."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this checkout to ``PYTHONPATH`` so that local Python workers can import the library.

    Workers on other machines need it installed, or shipped with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if (root := str(Path(__file__).resolve().parents[1])) not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    If none is configured, fall back to a temporary directory in local mode and raise otherwise.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tickgate-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_folder(spark: SparkSession, purpose: str) -> ScratchFolder:
    """Return a unique folder under the checkpoint root for one run's tables and checkpoints."""
    return ScratchFolder(spark, get_checkpoint_root(spark), purpose)


def materialized(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing Parquet to shared storage and reading it back.

    Later reads benefit from column pruning. Spark also gets the actual file sizes, which it uses
    to decide whether to broadcast the data in a join.
    """
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, "rows")
    rows.write.parquet(folder.path, mode="errorifexists")
    _scratch_folders.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that :func:`materialized` created inside the block.

    A streaming query would otherwise leak folders on every micro-batch.
    """
    folders: list[ScratchFolder] = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch folders."""
    outer_context = copy_context()
    with short_lived(spark):
        return outer_context.run(materialized, build_df())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across the actions in a block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[Result](
    spark: SparkSession, *jobs: Callable[[], Result]
) -> list[Result]:
    """Run independent jobs concurrently so that small jobs don't underutilize the cluster.

    The jobs inherit the caller's job group, and all of them finish before any exception is raised.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        thread_targets = [inheritable_thread_target(spark)(job) for job in jobs]
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
