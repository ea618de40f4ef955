"""Compare the skew-resistant operators to brute force, using low thresholds to cover every code path."""

import itertools
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import NAN, assert_rows_equal, create_df
from tickgate.operators.clipping import compute_sigma_clip_limits
from tickgate.operators.components import connected_components
from tickgate.operators.correlation import compute_correlation_matrices
from tickgate.operators.median import exact_median
from tickgate.operators.rows import keep_max_per_key
from tickgate.operators.series import Series
from tickgate.operators.smoothing import add_exponential_averages

SERIES = Series(["key"], ["position"], "chunk")


def create_series_df(spark, groups, chunk_rows=10):
    """Build a DataFrame of each group's values, indexed by position and split into skewed chunks."""
    rng, rows = random.Random(1), []
    for key, values in groups.items():
        chunk = 0
        for position, value in enumerate(values):
            chunk += rng.random() < 1 / chunk_rows or position in (1, 2)
            rows.append((key, position, chunk, value))
    rng.shuffle(rows)
    return create_df(
        spark, rows, "key string, position bigint, chunk bigint, value double"
    )


def test_keep_max_per_key_ranks_null_lowest_and_nan_highest(spark):
    rows = [("a", None, 9), ("a", 1.0, 1), ("b", NAN, 1), ("b", 1e30, 9)]
    rows += [("c", 2.0, 1), ("c", 2.0, 2)]
    result_df = keep_max_per_key(
        create_df(spark, rows, "k string, x double, y int"), ["k"], ["x"]
    )
    assert_rows_equal(result_df, [("a", 1.0, 1), ("b", NAN, 1), ("c", 2.0, 2)])


@pytest.mark.parametrize("reach", [1, 3, 25])
def test_look_back_matches_unchunked_window(spark, reach):
    series_df = create_series_df(
        spark, {"long": range(300), "short": [1, 2], "single": [5]}
    )

    def build_columns(window):
        return {"recent": F.collect_list("value").over(window.rowsBetween(-reach, 0))}

    expected_df = series_df.withColumns(
        build_columns(Window.partitionBy("key").orderBy("position"))
    )
    assert_rows_equal(SERIES.look_back(series_df, reach, build_columns), expected_df)


@pytest.mark.parametrize("reach", [1, 3, 25])
def test_filtered_look_back_matches_filtered_unchunked_window(spark, reach):
    rng = random.Random(reach)
    values = [rng.choice([None, *range(10)]) for _ in range(600)]
    series_df = create_series_df(
        spark, {"long": values, None: values[:80], "single": [9]}, 2 * reach
    )

    def build_columns(window):
        return {"recent": F.sum("value").over(window.rowsBetween(-reach, -1))}

    is_candidate = F.col("value") == 9
    predicate = is_candidate & (F.col("recent").isNull() | (F.col("recent") % 2 == 0))
    expected_df = series_df.withColumns(
        build_columns(Window.partitionBy("key").orderBy("position"))
    ).filter(predicate)
    assert_rows_equal(
        SERIES.look_back(series_df, reach, build_columns, predicate), expected_df
    )
    assert_rows_equal(
        SERIES.look_back(series_df, reach, build_columns, predicate, is_candidate),
        expected_df,
    )
    assert_rows_equal(
        SERIES.look_back(
            series_df.limit(0), reach, build_columns, predicate, is_candidate
        ),
        [],
    )


def test_range_partitioning_splits_series_with_identical_timestamps(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "12")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(6_000).selectExpr(
        "if(id % 2 = 0, 0, id % 100) AS key", "7 AS time", "id"
    )
    series = Series(["key"], ["time", "id"], "chunk")
    chunked_df = series.cut_into_ranges(skewed_df)
    assert (
        chunked_df.groupBy("key", "chunk").count().agg(F.max("count")).first()[0]
        < 1_000
    )
    previous = F.lag(F.struct("id")).over(Window.partitionBy("key").orderBy("id"))
    lagged_df = series.with_previous(chunked_df, "id").drop("chunk")
    assert_rows_equal(lagged_df, skewed_df.withColumn("previous", previous))


def test_row_numbers_are_consecutive_across_chunks(spark):
    numbered_df = SERIES.numbered(create_series_df(spark, {"a": range(60), "b": [0]}))
    expected = [("a", n, n + 1, n + 1 if n < 59 else None) for n in range(60)] + [
        ("b", 0, 1, None)
    ]
    assert_rows_equal(
        numbered_df.select("key", "position", "row_no", "following.position"), expected
    )


def test_equal_value_runs_merge_across_chunks_only_when_adjacent(spark):
    rng = random.Random(2)
    groups = {
        "choppy": rng.choices([1.0, 2.0], k=300),
        "calm": [
            v
            for v in rng.choices([1.0, 2.0, None], k=40)
            for _ in range(rng.randint(1, 30))
        ],
        "constant": [None] * 50,
    }
    expected = []
    for key, values in groups.items():
        start = 0
        for value, run in itertools.groupby(values):
            end = start + len(list(run))
            expected.append(
                (key, value, start, end - 1, end - start, end % len(values) or None)
            )
            start = end
    assert_rows_equal(SERIES.runs(create_series_df(spark, groups), "value"), expected)


@pytest.mark.parametrize("sort_limit", [3, 10_000])
def test_exact_median(spark, sort_limit):
    rng = random.Random(3)
    groups = {
        "odd": [rng.gauss(0, 1) for _ in range(501)],
        "outliers": [rng.gauss(0, 1e-3) for _ in range(498)] + [1e9, -1e5],
        "two values": [1.0] * 50 + [3.0] * 50,
        "mostly one": [2.0] * 90 + [rng.uniform(0, 4) for _ in range(10)],
        "constant": [0.1] * 20,
        "single": [-7.0],
    }
    medians_df = exact_median(
        create_series_df(spark, groups), ["key"], "value", sort_limit
    )
    assert sorted(map(tuple, medians_df.collect())) == sorted(
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    )


@pytest.mark.parametrize(("chunk_rows", "block_rows"), [(10, 4), (5_000, 1_024)])
def test_exponential_averages_match_recurrence(spark, chunk_rows, block_rows):
    rng = random.Random(4)
    alphas = {"quick": 0.9, "slow": 2 / 27}
    groups = {
        "long": [1e30] + [rng.uniform(10, 20) for _ in range(3_000)],
        "constant": [0.1] * 40,
        "single": [3.0],
    }
    expected = []
    for key, values in groups.items():
        averages = [values[0]] * len(alphas)
        for position, value in enumerate(values):
            averages = [
                ema + alpha * (value - ema)
                for ema, alpha in zip(averages, alphas.values())
            ]
            expected.append((key, position, *averages))
    series_df = create_series_df(spark, groups, chunk_rows)
    result_df = add_exponential_averages(series_df, SERIES, "value", alphas, block_rows)
    actual = result_df.select("key", "position", *alphas).collect()
    assert_rows_equal(actual, expected)
    assert {row[2:] for row in actual if row.key == "constant"} == {(0.1, 0.1)}


@pytest.mark.parametrize("values_per_task", [25, 10_000])
def test_sigma_clip_limits_match_for_single_task_and_aggregation_paths(
    spark, values_per_task
):
    rng = random.Random(5)
    groups = {
        "layers": [rng.gauss(0, 1) for _ in range(200)] + [1e2, -1e4, 1e6],
        "clean": [rng.random() for _ in range(50)],
        "constant": [0.1] * 30,
        "flat but one": [0.0] * 20 + [1.0],
    }
    expected = []
    for key, inliers in groups.items():
        for passes in itertools.count():
            mean, margin = statistics.mean(inliers), 4 * statistics.pstdev(inliers)
            if max(abs(value - mean) for value in inliers) <= margin:
                break
            inliers = [value for value in inliers if abs(value - mean) <= margin]
        expected.append(
            (key, len(groups[key]), len(inliers), passes, mean - margin, mean + margin)
        )
    series_df = create_series_df(spark, groups)
    assert_rows_equal(
        compute_sigma_clip_limits(series_df, SERIES, "value", 4.0, values_per_task),
        expected,
    )


@pytest.mark.parametrize("values_per_task", [1, 1000])
def test_sigma_clipping_keeps_boundary_value_regardless_of_group_size(
    spark, values_per_task
):
    rng = random.Random(7)
    groups = {f"g{n}": [0.0] * 16 + [rng.uniform(-0.1, 0.1)] for n in range(200)}
    limits_df = compute_sigma_clip_limits(
        create_series_df(spark, groups), SERIES, "value", 4.0, values_per_task
    )
    assert_rows_equal(limits_df.select("kept", "passes"), [(17, 0)] * 200)


@pytest.mark.parametrize("block_members", [2, 128])
def test_correlations_use_only_overlapping_timestamps(spark, block_members):
    rng = random.Random(6)
    series = {
        name: {t: rng.gauss(0, 1) for t in rng.sample(range(60), 45)}
        for name in "abcdé😀"
    }
    series["far from zero"] = {t: 1e4 + value / 10 for t, value in series["a"].items()}
    series["even times"] = {t: rng.random() for t in range(0, 60, 2)}
    series["flat at even times"] = {
        t: rng.random() if t % 2 else 0.1 for t in range(60)
    }
    series["apart"] = {t: rng.random() for t in range(60, 64)}
    series["other group"] = series["a"]
    group_ids = {name: int(name == "other group") for name in series}

    expected = []
    for a, b in itertools.combinations(sorted(series), 2):
        paired_values = np.array(
            [(series[a][t], series[b][t]) for t in series[a] if t in series[b]]
        )
        if group_ids[a] == group_ids[b] and len(paired_values):
            correlation = (
                float(np.corrcoef(paired_values.T)[0, 1])
                if np.ptp(paired_values, 0).all()
                else None
            )
            expected.append((0, a, b, len(paired_values), correlation))

    points_by_chunk = defaultdict(list)
    for name, values in series.items():
        for time, value in values.items():
            points_by_chunk[name, time // 25].append((time, value))
    chunks_df = create_df(
        spark,
        [(*key, values) for key, values in points_by_chunk.items()],
        "member string, stretch int, points array<struct<time: bigint, value: double>>",
    )
    members_df = create_df(spark, group_ids.items(), "member string, group_id bigint")
    assert_rows_equal(
        compute_correlation_matrices(chunks_df, members_df, block_members), expected
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain_nodes = random.Random(7).sample(range(100), 100)
    star_edges = [(299, leaf) for leaf in range(200, 299)]
    edges = [
        *itertools.pairwise(chain_nodes),
        *star_edges,
        (301, 302),
        (302, 300),
        (300, 301),
        (301, 300),
    ]
    components_df = connected_components(
        create_df(spark, edges, "a int, b int"), "a", "b"
    )
    assert_rows_equal(
        components_df,
        [(node, node // 100 * 100) for node in {*itertools.chain(*edges)}],
    )
