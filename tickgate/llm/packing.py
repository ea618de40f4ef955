"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Pieces are hash-partitioned into pools of bounded size, each an unbiased sample of the lengths. Each
pool is packed with :mod:`tickgate.llm.bin_search`, adding less than one sequence per pool compared
with packing globally. Only lengths need to be shuffled; token IDs can be joined back afterwards.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickgate.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from tickgate.llm.batches import (
    passthrough_struct,
    map_batches,
    map_groups,
    slice_batches,
    text_bytes,
)
from tickgate.llm.bin_search import best_fit, improve_packing
from tickgate.llm.tokenizing import load_tokenizer
from tickgate.workspace import materialized

SEQUENCE_TOKENS = 2048
POOL_PIECES = 1 << 15

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
PLACEMENT_SCHEMA = "sequence_id bigint, offset bigint"


def tokenize_into_pieces(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    The first piece holds the remainder and all others are full. ``start`` is the piece's token
    offset in the document. A null or empty text yields one piece containing only ``end_id``. Rows
    are split independently, including those with a null or duplicate ``doc_id``.
    """
    column_names = StructType.fromDDL(PIECE_SCHEMA).names

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            token_ids, offsets = load_tokenizer(tokenizer).encode(batch["text"], end_id)
            piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
            rows = offsets_to_row_indices(piece_offsets)
            piece_indices = np.arange(len(rows))
            remaining_pieces = piece_offsets[rows + 1] - 1 - piece_indices
            bounds = np.append(0, offsets[rows + 1] - remaining_pieces * capacity)
            columns = [
                batch["doc_id"].take(rows),
                (piece_indices - piece_offsets[rows]).astype(np.int32),
                bounds[:-1] - offsets[rows],
                np.diff(bounds),
                to_binary_array(token_ids, bounds),
            ]
            yield pa.record_batch(columns, column_names)

    texts = documents.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
    return map_batches(texts, tokenize_and_split, PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each (``doc_id``, ``piece``, ``length``) row.

    Pieces in a sequence are contiguous from offset 0. Other columns are passed through.
    Pieces of equal length are placed in ID order, and duplicate rows are placed separately.
    Rows without a positive length are dropped.
    """
    placement_schema = StructType.fromDDL(PLACEMENT_SCHEMA)
    passthrough = passthrough_struct(pieces.columns, placement_schema).alias("carried")
    rows = materialized(
        pieces.filter("length > 0").select("doc_id", "piece", "length", passthrough)
    )
    num_pools = max(1, math.ceil(rows.count() / pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "piece")]
        )
        bins = improve_packing(
            best_fit(pool["length"].to_numpy().tolist(), capacity), capacity
        )
        lengths = np.concatenate(bins)
        bin_offsets = lengths_to_offsets(np.array([len(items) for items in bins]))
        bin_ids = offsets_to_row_indices(bin_offsets)
        token_offsets = lengths_to_offsets(lengths)[:-1]
        sort_order = np.argsort(lengths, kind="stable")
        return pa.table(
            {
                "carried": pool["carried"],
                "sequence_id": bin_ids[sort_order] * num_pools
                + pool["pool"][0].as_py(),
                "offset": (token_offsets - token_offsets[bin_offsets[bin_ids]])[
                    sort_order
                ],
            }
        )

    pooled = rows.withColumn(
        "pool", F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(num_pools))
    )
    packed = map_groups(
        pooled,
        "pool",
        pack_pool,
        StructType([rows.schema["carried"], *placement_schema]),
    )
    return packed.select("carried.*", *placement_schema.names)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed pieces into one row per sequence with ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.reduce(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )
