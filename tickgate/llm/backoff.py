"""Score document perplexity with a stupid-backoff n-gram model (Brants et al., 2007).

The model is never collected on one node. Texts are exploded into n-grams and aggregated into a
hash-partitioned count table. Counts are joined back to the n-grams within the same partitions, and
word log scores are summed per document. Rows are pre-aggregated per bundle and shuffled using
:mod:`tickgate.llm.parcels`, so even the most frequent word adds only one row per bundle to a shard.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickgate.llm import parcels
from tickgate.llm.arrays import runs
from tickgate.llm.batches import map_groups
from tickgate.llm.parcels import BUNDLE_BYTES, Bundles, read_bundle, message_schema
from tickgate.llm.words import Words

ORDER = 3
BACKOFF = 0.4

SCORE_SCHEMA = (
    "n_words bigint, n_backoffs bigint, log10_score double, perplexity double"
)

# A key is a shard ID followed by this many hash bits. A shard holds about a million n-grams at any
# scale, so about one in a million collides with another and shares its count.
_KEY_BITS = 40

# Key of the zero-length n-gram, whose count is the total number of words.
_EMPTY_NGRAM = 0


def score_documents(
    documents_df: DataFrame,
    corpus_df: DataFrame | None = None,
    order: int = ORDER,
    backoff: float = BACKOFF,
    keep: Sequence[str] = ("doc_id",),
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Score each row using n-gram counts from ``corpus_df``, or leave-one-out counts if omitted.

    Words are split on ASCII whitespace, with A to Z lowercased. A word's score is its relative
    frequency given a context of up to ``order - 1`` preceding words. While that frequency is 0,
    the context is shortened by one word and the score is multiplied by ``backoff``.
    Out-of-vocabulary words get a count of 1.

    ``log10_score`` is summed over a text's ``n_words``, and ``n_backoffs`` counts backoff steps.
    ``perplexity`` is ``10 ** (-log10_score / n_words)``; null or empty text scores 0 and has null
    perplexity. Every row is scored regardless of ``doc_id``, and duplicate rows contribute to each
    other's counts.
    """
    score_schema = StructType.fromDDL(SCORE_SCHEMA)
    bundles = Bundles.of(documents_df, keep, score_schema, bundle_bytes)
    corpus_bundles = (
        bundles
        if corpus_df is None
        else Bundles.of(corpus_df, ["doc_id"], score_schema, bundle_bytes)
    )
    shards = max(bundles.count, corpus_bundles.count)

    ngrams_df = _explode_ngrams(bundles, order, shards)
    counts_df = _build_count_table(
        ngrams_df
        if corpus_df is None
        else _explode_ngrams(corpus_bundles, order, shards)
    )
    joined_df = (
        ngrams_df.groupBy("recipient")
        .cogroup(counts_df.groupBy("recipient"))
        .applyInArrow(_join_counts, message_schema("counts"))
    )
    score_bundle = partial(_sum_scores, order, shards, backoff, corpus_df is None)
    schema = StructType([bundles.rows.schema["carried"], *score_schema])
    return bundles.receive(joined_df, score_bundle, schema).select(
        "carried.*", *score_schema.names
    )


def _ngram_keys(
    words: Words, order: int, shards: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return all n-gram keys, lowest order first, and each order's end-word indices."""
    ends = [
        np.flatnonzero(words.places >= context_size) for context_size in range(order)
    ]
    hashes = np.concatenate(
        [ngrams[indices] for ngrams, indices in zip(words.ngrams(order), ends)]
    )
    keys = hashes % np.uint64((shards << _KEY_BITS) - 1) + np.uint64(1)
    return keys.astype(np.int64), ends


def _explode_ngrams(bundles: Bundles, order: int, shards: int) -> DataFrame:
    """Return each bundle's distinct n-grams and their counts, partitioned by hash."""

    def count_ngrams(rows: pa.Table) -> pa.Table:
        words = Words.split(read_bundle(rows)[1])
        keys, counts = np.unique(
            _ngram_keys(words, order, shards)[0], return_counts=True
        )
        keys = np.append(_EMPTY_NGRAM, keys)
        counts = np.append(len(words.codes), counts)
        routing_columns, offsets = parcels.build_routing_columns(
            rows, keys >> _KEY_BITS
        )
        keys = parcels.pack_rising(keys, offsets)
        counts = parcels.pack(counts, offsets)
        return pa.table({**routing_columns, "keys": keys, "counts": counts})

    ngrams_df = map_groups(
        bundles.rows, "bundle", count_ngrams, message_schema("keys", "counts")
    )
    return parcels.repartition_round_robin(ngrams_df, shards)


def _build_count_table(ngrams: DataFrame) -> DataFrame:
    """Aggregate to one row per shard, with its sorted keys and total counts in ``entries``."""

    # The unused senders column is needed to reuse the shuffle of the n-gram side of the join.
    @F.arrow_udf("array<binary>")
    def sum_counts(keys: pa.Array, counts: pa.Array, senders: pa.Array) -> pa.Scalar:
        keys = parcels.unpack_rising(keys)[0]
        sort_idx = np.argsort(keys, kind="stable")
        starts = runs(keys[sort_idx])[0]
        totals = np.add.reduceat(parcels.unpack(counts)[0][sort_idx], starts)
        offsets = np.array([0, len(starts)])
        columns = [
            parcels.pack_rising(keys[sort_idx[starts]], offsets),
            parcels.pack(totals, offsets),
        ]
        return pa.ListArray.from_arrays([0, 2], pa.concat_arrays(columns))[0]

    return ngrams.groupBy("recipient").agg(
        sum_counts("keys", "counts", "sender").alias("entries")
    )


def _join_counts(ngrams: pa.Table, table: pa.Table) -> pa.Table:
    """Left-join one shard's n-grams to its counts."""
    lookup_keys, offsets = parcels.unpack_rising(ngrams["keys"])
    counts = np.zeros(len(lookup_keys), np.int64)
    if len(table):
        entries = table["entries"][0].values
        keys = parcels.unpack_rising(entries[:1])[0]
        totals = parcels.unpack(entries[1:])[0]
        indices = np.searchsorted(keys, lookup_keys).clip(max=len(keys) - 1)
        counts = np.where(keys[indices] == lookup_keys, totals[indices], 0)
    return pa.table(
        {
            **parcels.build_reply_routing_columns(ngrams),
            "counts": parcels.pack(counts, offsets),
        }
    )


def _sum_scores(
    order: int,
    shards: int,
    backoff: float,
    leave_out: bool,
    rows: pa.Table,
    joined: pa.Table,
) -> pa.Table:
    """Score one bundle's texts from the corpus counts of its distinct n-grams."""
    rows, texts = read_bundle(rows)
    words = Words.split(texts)
    keys, ends = _ngram_keys(words, order, shards)
    totals = parcels.unpack(joined.sort_by("sender")["counts"])[0]
    sort_idx = np.argsort(keys, kind="stable")
    keys = keys[sort_idx]
    corpus_counts = totals[1:].repeat(runs(keys)[1])
    total_words = np.full(len(words.codes), totals[0])
    if leave_out:
        self_counts = runs(
            keys, np.concatenate([words.texts[idx] for idx in ends])[sort_idx]
        )[1]
        corpus_counts -= self_counts.repeat(self_counts)
        total_words -= words.counts[words.texts]
    counts = np.empty_like(corpus_counts)
    counts[sort_idx] = corpus_counts

    lower_counts, *higher_counts = np.split(
        counts, np.cumsum([len(idx) for idx in ends])[:-1]
    )
    freqs = lower_counts.clip(min=1) / total_words.clip(min=1)
    backoffs = np.zeros(len(freqs), np.int64)
    for idx, ngram_counts in zip(ends[1:], higher_counts):
        curr_counts = np.zeros_like(lower_counts)
        curr_counts[idx] = ngram_counts
        backoffs[idx] += ngram_counts == 0
        seen = np.flatnonzero(curr_counts)
        freqs[seen] = curr_counts[seen] / np.maximum(
            lower_counts[seen - 1], curr_counts[seen]
        )
        lower_counts = curr_counts

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.texts, values, len(rows)).astype(values.dtype)

    scores = sum_by_document(np.log10(freqs) + backoffs * np.log10(backoff))
    perplexities = 10 ** (-scores / words.counts.clip(min=1))
    return pa.table(
        {
            "carried": rows["carried"],
            "n_words": words.counts,
            "n_backoffs": sum_by_document(backoffs),
            "log10_score": scores,
            "perplexity": pa.array(perplexities, mask=words.counts == 0),
        }
    )
