"""Tests for Parquet tables, inboxes and the shared checkpoint directory."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df, collect_sorted_rows
from tickgate.sources.datasets import read_rows
from tickgate.sources.inbox import Inbox, split_in_arrival_order
from tickgate.sources.tables import KeyedTable, Table
from tickgate.workspace import (
    CHECKPOINT_SETTING,
    materialized,
    get_checkpoint_root,
    short_lived,
    run_concurrently,
)

SCHEMA = "key string, n int"


@pytest.fixture
def rows(spark):
    return lambda **values: create_df(spark, values.items(), SCHEMA)


def test_append_is_idempotent_per_load(spark, tmp_path, rows):
    table = Table(spark, tmp_path, SCHEMA)
    assert collect_sorted_rows(table.read()) == [] and not table.exists()
    for load_id in ["1", "11", "1"]:
        table.append(rows(a=int(load_id)), load_id)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 11)]
    assert table.loads() == ["1", "11"]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "key", "n"
    ) == collect_sorted_rows(table.read())


def test_replayed_overwrite_does_not_restore_old_rows(spark, tmp_path, rows):
    table = Table(spark, tmp_path, SCHEMA)
    table.replace(rows(a=1), "old")
    table.replace(rows(b=2), "new")
    table.append(rows(c=3), "more")
    table.replace(rows(a=1), "old")
    assert collect_sorted_rows(read_rows(spark, str(tmp_path), SCHEMA)) == [
        ("b", 2),
        ("c", 3),
    ]
    assert collect_sorted_rows(table.read(before="new")) == [("a", 1)]
    assert [Path(load_dir).suffix for load_dir in table.superseded()] == [".old"]


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, tmp_path, rows):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    table.replace(rows(a=1, b=1))
    table.upsert(rows(a=2), "cut")
    next(tmp_path.glob("*.cut/_SUCCESS")).unlink()
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 1)] and not table.has(
        "cut"
    )
    table.upsert(rows(a=3), "cut")
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 1)]


def test_upserts_survive_compaction_and_replays(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(KeyedTable, "ROLL_AFTER", 3)
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    changes = {
        "0": rows(a=9, b=9, c=9),
        "1": rows(a=1),
        "2": rows(b=2),
        "3": rows(b=0, d=3),
    }
    for load_id in "01230":
        table.upsert(changes[load_id], load_id)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 0), ("c", 9), ("d", 3)]
    assert len(table.superseded()) == 3


def test_many_loads_are_compacted_into_few_directories_without_duplication(
    spark, tmp_path, rows
):
    table = Table(spark, tmp_path, SCHEMA)
    table.replace(rows(base=0), "base")
    # Most loads are copies of the first, which is much faster than writing each through Spark.
    first_load_dir = next(tmp_path.glob("load=*"))
    for load_number in range(1, 300):
        if load_number % 8 == 1:
            table.append(rows(base=0), f"n{load_number}")
        else:
            shutil.copytree(
                first_load_dir,
                tmp_path / f"load={load_number:010d}.append.n{load_number}",
            )
    table.append(rows(again=1), "n5")
    input_dirs = {file.rpartition("/")[0] for file in table.read().inputFiles()}
    assert len(input_dirs) <= 2 * Table.ROLL_AFTER and any(
        path.endswith(".base") for path in input_dirs
    )
    assert collect_sorted_rows(table.read()) == [("base", 0)] * 300
    assert table.read(before="n70").count() == 70
    assert spark.read.parquet(str(tmp_path)).count() == 300


def test_large_loads_are_not_compacted_and_incomplete_compaction_is_ignored(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(Table, "ROLL_AFTER", 2)
    table = Table(spark, tmp_path, SCHEMA)
    for load_number in range(3):
        table.append(rows(a=load_number))
    next(tmp_path.glob("_rolled/*/_SUCCESS")).unlink()
    monkeypatch.setattr(Table, "LARGE_BYTES", 1)
    table.append(rows(a=3))
    assert not any("_rolled" in file for file in table.read().inputFiles())
    assert collect_sorted_rows(table.read()) == [("a", n) for n in range(4)]


def test_older_version_does_not_overwrite_newer_row(spark, tmp_path, rows):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], version=["n"])
    table.upsert(rows(a=5, b=1))
    table.upsert(rows(a=4, b=2))
    assert collect_sorted_rows(table.read()) == [("a", 5), ("b", 2)]


def test_read_groups_prunes_partitions(spark, tmp_path, rows):
    table = Table(spark, tmp_path, SCHEMA, partition_by=["n"])
    table.append(rows(a=1, b=1, c=2))
    # Corrupt this partition so the read fails unless it is pruned.
    next(tmp_path.glob("*/n=2/*.parquet")).write_bytes(b"not parquet")
    assert collect_sorted_rows(table.read_groups(rows(a=1), ["key"])) == [("a", 1)]


def test_load_name_with_path_traversal_is_rejected(spark, tmp_path, rows):
    with pytest.raises(ValueError, match="load's name"):
        Table(spark, tmp_path, SCHEMA).append(rows(a=1), "../elsewhere")


def test_inbox_delivery_is_idempotent_per_load(spark, tmp_path, rows):
    inbox = Inbox(spark, tmp_path, SCHEMA)
    assert collect_sorted_rows(inbox.read()) == []
    for load_id, value in [("x", 1), ("y", 2), ("x", 3)]:
        inbox.deliver(rows(a=value), load_id)
    assert (
        collect_sorted_rows(inbox.read()) == [("a", 1), ("a", 2)]
        and inbox.deliveries() == 2
    )


@pytest.mark.parametrize("parts", [1, 3, 50])
def test_splits_cover_all_rows_in_order_and_keep_ties_together(spark, parts):
    positions = [1] * 30 + [2, 3, 3, 4] * 5
    source_df = create_df(spark, [("a", n) for n in positions], SCHEMA)
    splits = [
        collect_sorted_rows(df, "n")
        for df in split_in_arrival_order(source_df, F.col("n"), parts)
    ]
    assert [n for split in splits for (n,) in split] == sorted(positions)
    assert sum(len(set(split)) for split in splits) == len(set(positions))


@pytest.mark.parametrize("parts", [1, 3, 50])
def test_inbox_replays_table_in_ordered_batches(spark, tmp_path, parts):
    source_df = create_df(spark, [("a", n // 2) for n in range(30)], SCHEMA)
    inbox = Inbox(spark, tmp_path, SCHEMA)
    snapshots = [
        sorted(collect_sorted_rows(inbox.read()))
        for _ in inbox.play(source_df, F.col("n"), parts)
    ]
    assert len(snapshots) == min(parts, 15) and snapshots[-1] == sorted(
        collect_sorted_rows(source_df)
    )
    assert all(
        len(rows) % 2 == 0 and rows == snapshots[-1][: len(rows)] for rows in snapshots
    )


def test_run_concurrently_waits_for_all_jobs_before_raising(spark, tmp_path, rows):
    def simulate_failure():
        raise InterruptedError

    table = Table(spark, tmp_path, SCHEMA)
    sc = spark.sparkContext
    with pytest.raises(InterruptedError):
        run_concurrently(spark, simulate_failure, lambda: table.append(rows(a=1)))
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    sc.setLocalProperty("owner", "desk")
    assert run_concurrently(spark, lambda: 1, lambda: sc.getLocalProperty("owner")) == [
        1,
        "desk",
    ]


def test_short_lived_cleans_up_only_results_materialized_in_its_scope(spark, rows):
    def file_exists(uri):
        return Path(urlparse(uri).path).exists()

    outer_df = materialized(rows(a=1))
    with short_lived(spark):
        files = materialized(outer_df).inputFiles()
        assert files and all(map(file_exists, files))
    assert not any(map(file_exists, files))
    assert collect_sorted_rows(materialized(outer_df)) == [("a", 1)]


def test_cluster_requires_configured_checkpoint_directory():
    sc = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    session = SimpleNamespace(sparkContext=sc, conf={})
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_root(session)
    session.conf[CHECKPOINT_SETTING] = "hdfs:///shared/"
    assert get_checkpoint_root(session) == "hdfs:///shared"
