"""Shuffle per-word or per-substring records at a few bytes each by batching them into messages.

Documents are hash-partitioned into *bundles* of a few megabytes, and keys into *shards*. All
records sent from one bundle to one shard, or the reverse, form one message (a *parcel*): a single
Spark row with a varint-encoded binary value per column. Responses preserve request order, so they
need no keys. Bundles and shards grow in number with the data while their size stays constant.
Messages shrink as a result, down to one record each, as in an ordinary shuffle.
"""

import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickgate.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from tickgate.llm.batches import passthrough_struct, map_batches, slice_batches
from tickgate.operators.rows import ensure_parallelism

BUNDLE_BYTES = 4 << 20

# Per-row overhead, which bounds the number of documents in a bundle even if they have no text.
_ROW_BYTES = 64
# Packed data takes several times more work per byte than ordinary shuffle data.
_TASKS_PER_PARTITION = 8


@dataclass(frozen=True)
class Bundles:
    """Documents partitioned into ``count`` bundles. All uses of ``rows`` in a query share a shuffle."""

    rows: DataFrame
    count: int

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        keep_columns: Sequence[str],
        result_schema: StructType,
        bundle_bytes: int,
    ) -> "Bundles":
        """Compress and bundle texts, with ``keep_columns`` to output alongside ``result_schema``."""
        text = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
        total_bytes = (
            documents.agg(F.sum(F.octet_length(text) + _ROW_BYTES)).first()[0] or 0
        )
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        count = max(parallelism, math.ceil(total_bytes / bundle_bytes))
        rows = ensure_parallelism(documents).select(
            F.pmod(F.xxhash64("doc_id", text), F.lit(count))
            .cast("int")
            .alias("bundle"),
            F.col("doc_id").cast("bigint"),
            passthrough_struct(keep_columns, result_schema).alias("carried"),
            text,
        )

        def compress(batches):
            compressor = zstandard.ZstdCompressor(level=1)
            for batch in slice_batches(batches):
                frames = [
                    compressor.compress(text) for text in batch["text"].to_pylist()
                ]
                yield batch.drop_columns("text").append_column("text", pa.array(frames))

        return cls(
            repartition_round_robin(
                map_batches(rows, compress, rows.schema), count, "bundle"
            ),
            count,
        )

    def receive(
        self,
        responses: DataFrame,
        func: Callable[..., pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup each bundle's rows with the messages addressed to it and apply ``func``."""
        grouped_responses = repartition_round_robin(responses, self.count).groupBy(
            "recipient"
        )
        return (
            self.rows.groupBy("bundle")
            .cogroup(grouped_responses)
            .applyInArrow(func, schema)
        )


def read_bundle(rows: pa.Table) -> tuple[pa.Table, pa.Array]:
    """Return a bundle's rows and decompressed texts in deterministic order, with null IDs last."""
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    decompressor = zstandard.ZstdDecompressor()
    texts = [decompressor.decompress(frame) for frame in rows["text"].to_pylist()]
    return rows, pa.array(texts, pa.large_binary())


def message_schema(*columns: str) -> str:
    """Return the DDL schema for messages with the given binary payload columns."""
    return ", ".join(
        ["recipient int", "sender int", *[f"{name} binary" for name in columns]]
    )


def repartition_round_robin(
    df: DataFrame, num_groups: int, column: str = "recipient"
) -> DataFrame:
    """Assign numbered groups to partitions round-robin to avoid the skew of hash partitioning."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(
        min(num_groups, _TASKS_PER_PARTITION * shuffle_partitions), column
    )


def build_routing_columns(
    bundle: pa.Table, recipients: np.ndarray
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return routing columns and offsets for a bundle's messages. ``recipients`` must be sorted."""
    starts, lengths = runs(recipients)
    columns = {
        "recipient": recipients[starts].astype(np.int32),
        "sender": np.full(len(starts), bundle["bundle"][0].as_py(), np.int32),
    }
    return columns, lengths_to_offsets(lengths)


def build_reply_routing_columns(parcels: pa.Table) -> dict[str, pa.ChunkedArray]:
    """Return routing columns for responses by swapping sender and recipient."""
    return {"recipient": parcels["sender"], "sender": parcels["recipient"]}


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode each row of integers, using 7 data bits and a continuation bit per byte."""
    values = values.astype(np.uint64)
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= np.uint64(1 << bits)
    starts = lengths_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | 0x80
        values = values >> np.uint64(7)
        positions = positions + 1
        if not values.all():
            remaining = np.flatnonzero(values)
            values = values[remaining]
            positions = positions[remaining]
    data[starts[1:] - 1] &= 0x7F
    return to_binary_array(data, starts[offsets])


def unpack(parcels: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack` into the original integers and offsets."""
    data, offsets = get_binary_buffers(parcels)
    end_positions = np.flatnonzero(data < 0x80)
    sizes = np.diff(end_positions, prepend=-1)
    values = data[end_positions].astype(np.int64)
    for i in range(1, sizes.max(initial=0)):
        remaining = slice(None) if sizes.min() > i else np.flatnonzero(sizes > i)
        values[remaining] = (
            values[remaining] << 7 | data[end_positions[remaining] - i] & 0x7F
        )
    return values, np.searchsorted(end_positions, offsets)


def pack_rising(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode rows of ascending integers before :func:`pack`, as deltas take fewer bytes."""
    deltas = np.diff(values, prepend=0)
    row_starts = offsets[offsets < len(values)]
    deltas[row_starts] = values[row_starts]
    return pack(deltas, offsets)


def unpack_rising(parcels: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_rising` into the original integers and offsets."""
    deltas, offsets = unpack(parcels)
    prefix_sums = lengths_to_offsets(deltas)
    return prefix_sums[1:] - prefix_sums[offsets[:-1]].repeat(np.diff(offsets)), offsets


def compress_text(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Concatenate and compress each row's byte ranges from ``data``."""
    compressor = zstandard.ZstdCompressor(level=1)
    frames = [
        compressor.compress(data[concat_ranges(starts[start:end], lengths[start:end])])
        for start, end in itertools.pairwise(offsets)
    ]
    return pa.array(frames, pa.binary())


def decompress_text(parcels: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decompress the output of :func:`compress_text` into a single byte array."""
    decompressor = zstandard.ZstdDecompressor()
    return np.frombuffer(
        b"".join(map(decompressor.decompress, parcels.to_pylist())), np.uint8
    )
