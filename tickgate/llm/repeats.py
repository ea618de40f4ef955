"""Exact substring deduplication: remove spans that also occur in an earlier document.

Identical byte windows are adjacent in a suffix array (Lee et al., 2022). A corpus-wide suffix array
would not fit on one machine, so the corpus is partitioned into small *blocks* such that all copies
of a window land in the same block. A separate suffix array is then built for each block.

1. Count the occurrences of each anchor (see :mod:`tickgate.llm.anchors`) and assign its windows to
   a block. Windows whose anchor occurs only once are skipped.
2. Shuffle runs of consecutive windows with the same block to that block as *passages*.
3. Use the block's suffix array to find each window's earliest document by exact byte comparison.
4. Remove the windows that occur in an earlier document.

A rare anchor's block is keyed by the text chunk where it first occurs, so a long duplicate span
needs few passages. A frequent anchor gets its own block, in which identical passages are
deduplicated both before and after the shuffle. If it occurs in many different contexts, such as at
the end of a boilerplate phrase, it is split into one block per window. This keeps block sizes from
growing with the corpus.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickgate.llm import parcels
from tickgate.llm.anchors import Segments, find_segments, window_hashes, window_parts
from tickgate.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    chunk_row_ranges,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    runs,
)
from tickgate.llm.batches import map_groups
from tickgate.llm.parcels import BUNDLE_BYTES, Bundles, read_bundle, message_schema
from tickgate.llm.suffix_array import build_suffix_arrays

WINDOW_BYTES = 50

REMOVAL_SCHEMA = "n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"

_BUNDLES_PER_SHARD = 3
# Anchor and block keys are a shard ID plus this many bits. Collisions cost time, not accuracy.
_KEY_BITS = 28
_CHUNK_BYTES = 256
# Anchors with more occurrences than this are considered frequent.
_RARE_THRESHOLD = 12
# Hash bits that identify an anchor's context (variant), and the number of distinct variants above
# which a frequent anchor is partitioned by window.
_VARIANT_BITS = 6
_VARIANT_THRESHOLD = 40
_SYMBOLS_PER_BATCH = 1 << 19

_NO_BLOCK, _BY_ANCHOR, _BY_WINDOW, _FIRST_STRETCH = range(4)

_ANCHORS_SCHEMA = message_schema("anchors", "details")
_ROUTES_SCHEMA = message_schema("routes")
_PASSAGES_SCHEMA = message_schema(
    "blocks", "doc_ids", "starts", "windows", "text", "repeats", "twins"
)
_DUPLICATES_SCHEMA = message_schema("repeats", "twins")


def remove_duplicate_spans(
    documents: DataFrame,
    width: int = WINDOW_BYTES,
    whole_characters: bool = False,
    keep: Sequence[str] = ("doc_id",),
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Remove every ``width``-byte window that also occurs in a row with a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes, before any removal. Each output row has the original size
    ``n_bytes``, the maximal removed ``spans``, their total size ``n_removed`` and the remaining
    bytes in ``kept``. With ``whole_characters``, spans are expanded to character boundaries so
    that ``kept`` is valid UTF-8.

    Null texts are treated as empty. Duplicates within a text, or between rows with the same
    ``doc_id``, are preserved. A null ``doc_id`` sorts last.
    """
    if width < 8:
        raise ValueError("A window has at least 8 bytes")
    result_schema = StructType.fromDDL(REMOVAL_SCHEMA)
    bundles = Bundles.of(documents, keep, result_schema, bundle_bytes)
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    shards = max(parallelism, bundles.count // _BUNDLES_PER_SHARD)

    def map_shards(messages: DataFrame, func: Callable, schema: str) -> DataFrame:
        return map_groups(
            parcels.repartition_round_robin(messages, shards), "recipient", func, schema
        )

    anchors = map_groups(
        bundles.rows, "bundle", partial(_emit_anchors, width, shards), _ANCHORS_SCHEMA
    )
    routes = map_shards(anchors, partial(_assign_blocks, bundles.count), _ROUTES_SCHEMA)
    passages = bundles.receive(
        routes, partial(_emit_passages, width, shards), _PASSAGES_SCHEMA
    )
    duplicates = map_shards(
        passages, partial(_find_duplicates, width), _DUPLICATES_SCHEMA
    )
    output_schema = StructType([bundles.rows.schema["carried"], *result_schema])
    deduplicated = bundles.receive(
        duplicates, partial(_remove_windows, width, whole_characters), output_schema
    )
    return deduplicated.select("carried.*", *result_schema.names)


def deduplicate_text(documents: DataFrame, width: int = WINDOW_BYTES) -> DataFrame:
    """Remove duplicate spans from ``text``, preserving all other columns.

    Fully duplicated documents are dropped. Null and empty texts are left unchanged.
    """
    document = (
        F.struct("*").withField("text", F.substring("text", 1, 0)).alias("document")
    )
    wrapped = documents.select("doc_id", "text", document)
    deduplicated = remove_duplicate_spans(
        wrapped, width, whole_characters=True, keep=["document"]
    )
    text = F.concat("document.text", F.col("kept").cast("string"))
    retained = deduplicated.filter("n_removed = 0 OR n_removed < n_bytes")
    return retained.select(
        F.col("document").withField("text", text).alias("row")
    ).select("row.*")


def find_earliest_owners(
    data: np.ndarray,
    offsets: np.ndarray,
    blocks: np.ndarray,
    doc_ids: np.ndarray,
    width: int,
) -> np.ndarray:
    """For each window of each passage, return the smallest document ID containing it in that block."""
    lengths = np.diff(offsets)
    window_counts = lengths - width + 1
    window_offsets = lengths_to_offsets(window_counts)
    min_doc_ids = doc_ids.repeat(window_counts)

    # Batch similarly sized blocks so that large ones do not hold up construction for small ones.
    blocks = np.unique(blocks, return_inverse=True)[1]
    passage_order = np.lexsort((blocks, np.bincount(blocks, lengths)[blocks]))
    block_bounds = lengths_to_offsets(runs(blocks[passage_order])[1])
    for start, end in chunk_row_ranges(
        lengths_to_offsets(lengths[passage_order])[block_bounds], _SYMBOLS_PER_BATCH
    ):
        bounds = block_bounds[start : end + 1]
        batch_indices = passage_order[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        text = data[concat_ranges(offsets[batch_indices], lengths[batch_indices])]
        starts = lengths_to_offsets(lengths[batch_indices])
        symbols = np.insert(text + np.uint16(1), starts[bounds[1:]], 0)
        suffixes = build_suffix_arrays(symbols, starts[bounds] + np.arange(len(bounds)))

        window_ids = np.full(len(symbols), -1)
        window_starts = concat_ranges(
            starts[:-1] + offsets_to_row_indices(bounds), window_counts[batch_indices]
        )
        window_ids[window_starts] = concat_ranges(
            window_offsets[batch_indices], window_counts[batch_indices]
        )
        suffixes = suffixes[window_ids[suffixes] >= 0]
        run_starts, run_lengths = runs(
            *window_parts(symbols.astype(np.uint8), suffixes, width)
        )
        window_order = window_ids[suffixes]
        min_doc_ids[window_order] = np.minimum.reduceat(
            min_doc_ids[window_order], run_starts
        ).repeat(run_lengths)
    return min_doc_ids


def _to_shard_keys(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (hashes % np.uint64(shards << _KEY_BITS)).astype(np.int64)


def _sort_segments(
    segments: Segments, shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort a bundle's segments by anchor and variant; return the order, keys and an emit mask.

    Once a variant is frequent within the bundle, further occurrences cannot affect block
    assignment, so the mask excludes them.
    """
    variants = (segments.digests >> np.uint64(64 - _VARIANT_BITS)).astype(np.int64)
    keys = _to_shard_keys(segments.anchors, shards) << _VARIANT_BITS | variants
    sort_order = np.argsort(keys, kind="stable")
    keys = keys[sort_order]
    run_starts, run_lengths = runs(keys)
    return (
        sort_order,
        keys,
        np.arange(len(keys)) - run_starts.repeat(run_lengths) <= _RARE_THRESHOLD,
    )


def _emit_anchors(width: int, shards: int, rows: pa.Table) -> pa.Table:
    """Emit the chunk and variant of a bundle's anchor occurrences to each anchor's shard."""
    segments = find_segments(*get_binary_buffers(read_bundle(rows)[1]), width)
    sort_order, keys, emit_mask = _sort_segments(segments, shards)
    anchors, variants = np.divmod(keys[emit_mask], 1 << _VARIANT_BITS)
    chunk_ids = segments.starts[sort_order[emit_mask]] // _CHUNK_BYTES
    routing_cols, offsets = parcels.build_routing_columns(rows, anchors >> _KEY_BITS)
    details = parcels.pack(chunk_ids << _VARIANT_BITS | variants, offsets)
    anchors = parcels.pack_rising(anchors, offsets)
    return pa.table({**routing_cols, "anchors": anchors, "details": details})


def _assign_blocks(bundles: int, census: pa.Table) -> pa.Table:
    """Assign a route to the windows of each anchor occurrence in one shard."""
    census = census.sort_by("sender")
    anchors, offsets = parcels.unpack_rising(census["anchors"])
    chunk_ids, variants = np.divmod(
        parcels.unpack(census["details"])[0], 1 << _VARIANT_BITS
    )
    senders = census["sender"].to_numpy()[offsets_to_row_indices(offsets)]
    sort_order = np.argsort(anchors, kind="stable")
    run_starts, counts = runs(anchors[sort_order])
    variant_masks = np.bitwise_or.reduceat(
        np.uint64(1) << variants[sort_order].astype(np.uint64), run_starts
    )
    first_indices = sort_order[run_starts]
    routes = np.empty(len(anchors), np.int64)
    routes[sort_order] = np.select(
        [
            counts == 1,
            counts <= _RARE_THRESHOLD,
            np.bitwise_count(variant_masks) <= _VARIANT_THRESHOLD,
        ],
        [
            _NO_BLOCK,
            _FIRST_STRETCH
            + chunk_ids[first_indices] * bundles
            + senders[first_indices],
            _BY_ANCHOR,
        ],
        _BY_WINDOW,
    ).repeat(counts)
    return pa.table(
        {
            **parcels.build_reply_routing_columns(census),
            "routes": parcels.pack(routes, offsets),
        }
    )


def _find_canonical_passages(
    data: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    blocks: np.ndarray,
    sort_keys: np.ndarray,
) -> np.ndarray:
    """Return the index of each passage's canonical copy.

    In a frequent block, this is the identical passage with the smallest sort key. In other blocks,
    each passage maps to itself.
    """
    canonical_indices = np.arange(len(starts))
    frequent_indices = np.flatnonzero(blocks & 1)
    frequent_indices = frequent_indices[
        np.lexsort((sort_keys[frequent_indices], blocks[frequent_indices]))
    ]
    for start, end in chunk_row_ranges(
        lengths_to_offsets(sizes[frequent_indices]), BUNDLE_BYTES
    ):
        batch_indices = frequent_indices[start:end]
        texts = to_binary_array(
            data[concat_ranges(starts[batch_indices], sizes[batch_indices])],
            lengths_to_offsets(sizes[batch_indices]),
        )
        texts = texts.dictionary_encode().indices.to_numpy()
        group_ids = (
            offsets_to_row_indices(lengths_to_offsets(runs(blocks[batch_indices])[1]))
            << 32
            | texts
        )
        _, first_indices, group_ids = np.unique(
            group_ids, return_index=True, return_inverse=True
        )
        canonical_indices[batch_indices] = batch_indices[first_indices[group_ids]]
    return canonical_indices


def _build_passages(
    data: np.ndarray, offsets: np.ndarray, answers: np.ndarray, width: int, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a bundle's passages as columns of (start, window count, block).

    Odd block keys mark frequent blocks. Copies removed by local deduplication are returned
    separately, as columns of (start, window count, source start).
    """
    segments = find_segments(data, offsets, width)
    sort_order, _, emit_mask = _sort_segments(segments, shards)
    routes = np.empty(len(sort_order), np.int64)
    routes[sort_order] = answers[emit_mask.cumsum() - 1]
    duplicates = []

    def deduplicate_passages(
        starts: np.ndarray, window_counts: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        blocks = _to_shard_keys(hashes, shards) | 1
        sources = starts[
            _find_canonical_passages(
                data, starts, window_counts + width - 1, blocks, starts
            )
        ]
        duplicates.append(
            np.stack([starts, window_counts, sources])[:, sources != starts]
        )
        return np.stack([starts, window_counts, blocks])[:, sources == starts]

    by_anchor, high_cardinality = (
        deduplicate_passages(*[column[routes == route] for column in segments[:3]])
        for route in (_BY_ANCHOR, _BY_WINDOW)
    )
    window_starts = concat_ranges(*high_cardinality[:2])
    by_window = deduplicate_passages(
        window_starts,
        np.ones_like(window_starts),
        window_hashes(data, window_starts, width),
    )

    is_rare = routes >= _FIRST_STRETCH
    starts = segments.starts[is_rare]
    window_counts = segments.windows[is_rare]
    blocks = _to_shard_keys(splitmix64(routes[is_rare]), shards) & ~1
    run_starts = runs(blocks, starts - lengths_to_offsets(window_counts)[:-1])[0]
    by_chunk = np.stack(
        [
            starts[run_starts],
            np.add.reduceat(window_counts, run_starts),
            blocks[run_starts],
        ]
    )
    return np.hstack([by_chunk, by_anchor, by_window]), np.hstack(duplicates)


def _emit_passages(
    width: int, shards: int, rows: pa.Table, routes: pa.Table
) -> pa.Table:
    """Emit a bundle's passages to their assigned blocks.

    Locally deduplicated copies of an earlier document's passage are known duplicates and go in
    ``repeats``. Copies within the same document go in ``twins`` and are removed only where their
    source is removed. The shards pass both through unchanged.
    """
    rows, texts = read_bundle(rows)
    data, offsets = get_binary_buffers(texts)
    assigned_routes = parcels.unpack(routes.sort_by("sender")["routes"])[0]
    passages, duplicates = _build_passages(
        data, offsets, assigned_routes, width, shards
    )
    starts, window_counts, blocks = passages[
        :, np.lexsort((passages[0], passages[2] >> _KEY_BITS))
    ]
    routing_cols, bounds = parcels.build_routing_columns(rows, blocks >> _KEY_BITS)
    doc_ids = rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()

    def get_doc_ids(positions: np.ndarray) -> np.ndarray:
        return doc_ids[np.searchsorted(offsets, positions, "right") - 1]

    def pack_evenly(records: np.ndarray) -> pa.Array:
        split_offsets = np.linspace(0, len(records), len(bounds)).astype(np.int64)
        return parcels.pack(records.ravel(), split_offsets * records.shape[1])

    duplicates = duplicates[:, duplicates[0].argsort()]
    is_same_doc = get_doc_ids(duplicates[0]) == get_doc_ids(duplicates[2])
    copy_starts, copy_window_counts, _ = duplicates[:, ~is_same_doc]
    return pa.table(
        {
            **routing_cols,
            "blocks": parcels.pack(blocks % (1 << _KEY_BITS), bounds),
            "doc_ids": parcels.pack_rising(get_doc_ids(starts), bounds),
            "starts": parcels.pack_rising(starts, bounds),
            "windows": parcels.pack(window_counts, bounds),
            "text": parcels.compress_text(
                data, starts, window_counts + width - 1, bounds
            ),
            "repeats": pack_evenly(
                _merge_intervals(copy_starts, copy_starts + copy_window_counts)
            ),
            "twins": pack_evenly(duplicates[:, is_same_doc].T),
        }
    )


def _find_duplicates(width: int, passages: pa.Table) -> pa.Table:
    """Find the runs of windows in one shard's passages that occur in an earlier document."""
    blocks, bounds = parcels.unpack(passages["blocks"])
    doc_ids, starts = (
        parcels.unpack_rising(passages[name])[0] for name in ("doc_ids", "starts")
    )
    window_counts = parcels.unpack(passages["windows"])[0]
    data = parcels.decompress_text(passages["text"])
    offsets = lengths_to_offsets(window_counts + width - 1)

    canonical_indices = _find_canonical_passages(
        data, offsets[:-1], np.diff(offsets), blocks, doc_ids
    )
    unique_indices, canonical_indices = np.unique(
        canonical_indices, return_inverse=True
    )
    text_buffers = get_binary_buffers(
        to_binary_array(data, offsets).take(unique_indices)
    )
    min_doc_ids = find_earliest_owners(
        *text_buffers, blocks[unique_indices], doc_ids[unique_indices], width
    )
    window_offsets = lengths_to_offsets(window_counts[unique_indices])[
        canonical_indices
    ]

    # Shift each message into a disjoint position range so runs are not merged across messages.
    stride = starts.max() + window_counts.max() + 1
    starts = starts + stride * offsets_to_row_indices(bounds)
    intervals = []
    for start, end in chunk_row_ranges(
        lengths_to_offsets(window_counts), _SYMBOLS_PER_BATCH
    ):
        counts = window_counts[start:end]
        batch_min_doc_ids = min_doc_ids[
            concat_ranges(window_offsets[start:end], counts)
        ]
        duplicates = concat_ranges(starts[start:end], counts)[
            batch_min_doc_ids < doc_ids[start:end].repeat(counts)
        ]
        intervals.append(_merge_intervals(duplicates, duplicates + 1).ravel())
    message_indices, duplicates = np.divmod(np.concatenate(intervals), stride)
    duplicates = parcels.pack(
        duplicates, np.searchsorted(message_indices, np.arange(len(bounds)))
    )
    duplicates = pc.binary_join_element_wise(
        duplicates, passages["repeats"].cast(duplicates.type), b""
    )
    routing_cols = parcels.build_reply_routing_columns(passages)
    return pa.table({**routing_cols, "repeats": duplicates, "twins": passages["twins"]})


def _merge_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent intervals into (start, end) rows. ``starts`` must be sorted."""
    max_ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_ends[:-1]
    return np.column_stack([starts[is_boundary[:-1]], max_ends[is_boundary[1:]]])


def _collect_duplicate_windows(num_bytes: int, answers: pa.Table) -> np.ndarray:
    """Return the start and end positions of each run of duplicate windows in a bundle."""
    is_duplicate = np.zeros(num_bytes, bool)
    starts, ends = parcels.unpack(answers["repeats"])[0].reshape(-1, 2).T
    is_duplicate[concat_ranges(starts, ends - starts)] = True
    starts, window_counts, sources = (
        parcels.unpack(answers["twins"])[0].reshape(-1, 3).T
    )
    copies = concat_ranges(starts, window_counts)
    sources = concat_ranges(sources, window_counts)
    # Propagate twice, since a segment's source windows may themselves be same-document copies.
    for _ in range(2):
        is_duplicate[copies] = is_duplicate[sources]
    return (
        np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )


def _remove_windows(
    width: int, whole_characters: bool, rows: pa.Table, answers: pa.Table
) -> pa.Table:
    """Remove the duplicate windows reported by the shards from one bundle's texts."""
    rows, texts = read_bundle(rows)
    data, offsets = get_binary_buffers(texts)
    starts, ends = _collect_duplicate_windows(len(data), answers) + [[0], [width - 1]]
    if whole_characters:
        is_continuation = np.append(data >> 6 == 0b10, False)
        is_continuation[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]

    # Pad between adjacent texts so spans are not merged across documents.
    padding = np.searchsorted(offsets, starts, "right") - 1
    padded_offsets = offsets + np.arange(len(offsets))
    spans = _merge_intervals(starts + padding, ends + padding)
    bounds = np.searchsorted(spans[:, 0], padded_offsets)
    bundle_spans = spans - offsets_to_row_indices(bounds)[:, None]
    run_lengths = np.diff(bundle_spans.ravel(), prepend=0, append=len(data))
    keep_mask = (np.arange(len(run_lengths)) % 2 == 0).repeat(run_lengths)
    cumulative_removed = lengths_to_offsets(run_lengths[1::2])[bounds]
    doc_spans = (spans - padded_offsets[offsets_to_row_indices(bounds), None]).T.copy()
    return pa.table(
        {
            "carried": rows["carried"],
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(cumulative_removed),
            "spans": pa.ListArray.from_arrays(
                bounds.astype(np.int32),
                pa.StructArray.from_arrays(doc_spans, ["start", "end"]),
            ),
            "kept": to_binary_array(data[keep_mask], offsets - cumulative_removed),
        }
    )
