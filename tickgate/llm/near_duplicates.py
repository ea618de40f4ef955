"""Near-duplicate document detection using MinHash LSH, odd sketches and exact Jaccard similarity.

Identical shingle sets are deduplicated first, followed by two passes over the LSH buckets. Each
pass filters candidates by sketch and assigns them to comparison blocks of bounded size (the
``meeting`` column), where their texts are compared. A block emits star edges for each cluster it
finds instead of all matching pairs.

The first pass compares each set with only one leader per bucket. This takes linear time and
connects nearly all of a large cluster. The second checks every pair in a bucket that still spans
different clusters, so no link that affects the result is skipped.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgate.llm import sketches
from tickgate.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    runs,
)
from tickgate.llm.batches import (
    map_batches,
    map_texts,
    slice_batches,
    text_bytes,
    rebatch_by_group,
)
from tickgate.llm.clusters import find_clusters, local_connected_components
from tickgate.llm.sketches import Outlines
from tickgate.llm.tiles import SLICE_COLUMNS, partition_into_tiles, iter_tiles
from tickgate.operators.rows import join_lookup, ensure_parallelism
from tickgate.workspace import materialize_with_cleanup, materialized

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

# Target number of members per bucket slice. Slices hold fewer when documents are unusually long.
SLICE_MEMBERS = 256
_TYPICAL_SHINGLE_COUNT = 2000
_LEADERS_PER_SET = 3
_MEMBERS_PER_COMPARISON = 32
_BATCH_ROWS = 8192


def find_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    bands: int = sketches.BANDS,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent``. A component's ID is its lowest ``doc_id``. There are no false positives, and
    the false negative rate at exactly 80 percent is about 1 in 100,000. Lower thresholds need 60,
    80 or 120 ``bands``.

    Text is split on ASCII whitespace and only A to Z are lowercased. A text with fewer than
    ``width`` words forms one shingle. Null texts and texts without words have no shingles or links.
    Duplicate rows each produce an output row. Links are between IDs, so different texts with the
    same ``doc_id`` can merge their clusters. Rows with a null ID are dropped.
    """
    documents = documents.select(F.col("doc_id").cast("bigint"), "text").dropna(
        subset="doc_id"
    )
    sketch_fn = partial(sketches.sketch, width=width, bands=bands)
    sketched = materialized(
        map_texts(ensure_parallelism(documents), sketch_fn, sketches.SKETCH_SCHEMA)
    )
    representative = F.min(F.struct("doc_id", "bands", *Outlines._fields)).alias(
        "first"
    )
    sets = sketched.filter("n_shingles > 0").groupBy("set_digest").agg(representative)
    sets = materialized(sets.select("set_digest", "first.*"))

    clusters = materialize_with_cleanup(
        documents.sparkSession,
        partial(_find_duplicate_groups, sets, documents, width, percent),
    )
    roots = _with_roots(sets.select("set_digest", "doc_id"), clusters).drop("doc_id")
    component = F.coalesce("root", "doc_id")
    return join_lookup(sketched, roots, "set_digest").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (F.col("doc_id") == component).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ``doc_id`` per cluster and preserving all columns.

    Rows with a null ``doc_id`` or without words are retained.
    """
    duplicates = (
        find_near_duplicates(documents, width, percent)
        .filter("NOT kept")
        .select("doc_id")
    )
    duplicates = materialized(duplicates)
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _find_duplicate_groups(
    sets: DataFrame, documents: DataFrame, width: int, percent: int
) -> DataFrame:
    """Map each linked set's ``doc_id`` (``node``) to the lowest ID in its cluster (``root``)."""
    members = materialized(_bucket_members(sets))
    sketch_df = sets.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    texts = documents.select("doc_id", text_bytes().alias("text"))
    candidates = materialized(
        sketch_df.select("doc_id", *Outlines._fields).join(texts, "doc_id")
    )
    sketch_df = candidates.drop("text")

    def find_links(blocks: DataFrame) -> DataFrame:
        block_docs = blocks.distinct().join(candidates, "doc_id")
        block_docs = block_docs.repartition("meeting").sortWithinPartitions(
            "meeting", "doc_id"
        )
        verify = partial(_verify_candidates, width, percent)
        return materialized(
            map_batches(block_docs, verify, "left bigint, right bigint")
        )

    clusters = materialized(
        find_clusters(find_links(_find_leader_candidates(members, sketch_df, percent)))
    )
    new_links = find_links(
        _find_cross_group_candidates(members, clusters, sketch_df, percent)
    )
    return clusters if new_links.isEmpty() else find_clusters(new_links.union(clusters))


def _bucket_members(sets: DataFrame) -> DataFrame:
    """Return the members of each ``bucket`` with multiple sets, and its number of ``slices``."""
    weight = F.greatest(F.lit(1), F.floor(F.col("n_shingles") / _TYPICAL_SHINGLE_COUNT))
    entries = sets.select(
        "doc_id", weight.alias("share"), F.explode("bands").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.ceil(F.sum("share") / SLICE_MEMBERS).alias("slices"),
    )
    return join_lookup(
        entries.drop("share"), buckets.filter("size > 1"), "bucket", "inner"
    )


def _with_roots(df: DataFrame, clusters: DataFrame) -> DataFrame:
    df = df.join(clusters.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return df.withColumn("root", F.coalesce("root", "doc_id"))


def _find_leader_candidates(
    members: DataFrame, sketch_df: DataFrame, percent: int
) -> DataFrame:
    """Assign each set to comparison blocks with the most similar leaders of its slices.

    In large slices the leader varies by band, so every large cluster gets some leaders.
    """

    def pair_with_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["slice"], _BATCH_ROWS):
            sets = Outlines.of(batch)
            doc_ids = batch["doc_id"]
            keys = batch["slice"].to_numpy()
            starts, sizes = runs(keys)
            leaders = (starts + keys[starts] % (sizes // 8 + 1)).repeat(sizes)
            followers = np.flatnonzero(leaders != np.arange(len(batch)))
            pairs = sets.plausible(followers, leaders[followers], percent)
            # Salt large slices into several blocks, since only the leader's text is replicated.
            num_salts = (
                (sizes // _MEMBERS_PER_COMPARISON + 1).repeat(sizes).astype(np.uint64)
            )
            salt = (splitmix64(doc_ids.to_numpy()) % num_salts).astype(np.int64)[
                pairs[0]
            ]
            columns = [*map(doc_ids.take, pairs), salt, 1 - sets.similarity(*pairs)]
            yield pa.record_batch(columns, ["doc_id", "leader", "sitting", "distance"])

    slice_key = F.xxhash64(
        "bucket", F.pmod(F.xxhash64("doc_id", "bucket"), F.col("slices"))
    )
    rows = members.select("doc_id", slice_key.alias("slice")).join(sketch_df, "doc_id")
    rows = rows.repartition("slice").sortWithinPartitions("slice", F.xxhash64("doc_id"))
    sorted_leaders = F.sort_array(
        F.collect_list(F.struct("distance", "leader", "sitting"))
    )
    block_key = F.xxhash64("leader", "sitting").alias("meeting")
    return (
        map_batches(
            rows,
            pair_with_leaders,
            "doc_id bigint, leader bigint, sitting bigint, distance double",
        )
        .repartition("doc_id")
        .groupBy("doc_id", "leader", "distance")
        .agg(F.max("sitting").alias("sitting"))
        .groupBy("doc_id")
        .agg(F.slice(sorted_leaders, 1, _LEADERS_PER_SET).alias("nearest"))
        .select("doc_id", F.inline("nearest"))
        .select(block_key, F.explode(F.array("doc_id", "leader")).alias("doc_id"))
        .withColumn("root", F.col("doc_id"))
    )


def _find_cross_group_candidates(
    members: DataFrame, clusters: DataFrame, sketch_df: DataFrame, percent: int
) -> DataFrame:
    """Build comparison blocks for likely matches that share a bucket but not yet a cluster.

    At least one set in each such pair is outside the bucket's largest cluster, so only those sets
    need to be on the query side.
    """

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["bucket", *SLICE_COLUMNS], _BATCH_ROWS):
            sets, rows = Outlines.of(batch), np.arange(len(batch))
            doc_ids = batch["doc_id"].to_numpy()
            roots = batch["root"].to_numpy()
            tiles = iter_tiles(batch, "bucket")
            pairs = np.hstack(
                [sets.plausible(rows[a, None], rows[b], percent) for a, b in tiles]
            )
            candidate_rows, components = local_connected_components(
                *pairs[:, roots[pairs[0]] != roots[pairs[1]]]
            )
            # Key components by lowest doc_id so those found by several bands are verified once.
            min_doc_ids = doc_ids.copy()
            np.minimum.at(min_doc_ids, components, doc_ids[candidate_rows])
            candidates = batch.select(["doc_id", "root", *SLICE_COLUMNS]).take(
                candidate_rows
            )
            yield candidates.append_column("host", pa.array(min_doc_ids[components]))

    members = _with_roots(members, clusters)
    cluster_sizes = (
        members.groupBy("bucket", "size", "root").count().filter("count < size")
    )
    largest_clusters = cluster_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "root")).alias("largest")
    )
    mixed_buckets = join_lookup(members, largest_clusters, "bucket", "inner").select(
        "bucket",
        "doc_id",
        "root",
        (F.col("root") != F.col("largest.root")).alias("outsider"),
        F.col("slices").alias("resident_slices"),
        F.ceil(F.expr("slices * (size - largest.count) / size")).alias(
            "visitor_slices"
        ),
    )
    rows = partition_into_tiles(
        mixed_buckets.join(sketch_df, "doc_id"),
        "bucket",
        "doc_id",
        F.lit(True),
        F.col("outsider"),
    )
    schema = ", ".join(
        f"{name} bigint" for name in ("doc_id", "root", *SLICE_COLUMNS, "host")
    )
    block_key = F.xxhash64("host", *SLICE_COLUMNS).alias("meeting")
    return map_batches(rows, filter_candidates, schema).select(
        block_key, "doc_id", "root"
    )


def _verify_candidates(
    width: int, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link the clusters (``root``) in each block whose sets meet the exact Jaccard threshold."""
    for batch in rebatch_by_group(slice_batches(batches), ["meeting"], _BATCH_ROWS):
        sets = Outlines.of(batch)
        roots = batch["root"].to_numpy()
        shingles, offsets = sketches.build_exact_shingle_sets(batch["text"], width)
        sizes = np.diff(offsets)
        last_seen = np.full(shingles.max(initial=0) + 1, -1)
        new_roots = roots.copy()
        for start, count in zip(*runs(batch["meeting"].to_numpy())):
            block_roots = new_roots[start : start + count]
            for row in range(start, start + count - 1):
                candidates = row + np.flatnonzero(
                    new_roots[row : start + count] != new_roots[row]
                )
                if len(candidates) and len(
                    candidates := sets.plausible(row, candidates, percent)[1]
                ):
                    last_seen[shingles[offsets[row] : offsets[row + 1]]] = row
                    hits = (
                        last_seen[
                            shingles[
                                concat_ranges(offsets[candidates], sizes[candidates])
                            ]
                        ]
                        == row
                    )
                    overlap = row_sums(hits, lengths_to_offsets(sizes[candidates]))
                    is_similar = 100 * overlap >= percent * (
                        sizes[row] + sizes[candidates] - overlap
                    )
                    linked_roots = new_roots[[row, *candidates[is_similar]]]
                    block_roots[np.isin(block_roots, linked_roots)] = linked_roots.min()
        changed = new_roots != roots
        yield pa.record_batch([new_roots[changed], roots[changed]], ["left", "right"])
