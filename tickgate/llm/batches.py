"""Run NumPy code on Spark partitions in batches bounded by byte size or row count."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickgate.llm.arrays import chunk_row_ranges, lengths_to_offsets, runs
from tickgate.workspace import add_library_to_worker_path

# Intermediate arrays are many times larger than the input text and should fit in per-core memory.
SLICE_BYTES = 1 << 20


def text_bytes() -> Column:
    """Return ``text`` as valid UTF-8 bytes. Null becomes empty; malformed bytes become U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).cast(
        "binary"
    )


def passthrough_struct(keep: Sequence[str], result_schema: StructType) -> Column:
    """Pack the ``keep`` columns into a struct, omitting any named like a result column."""
    result_names = {name.lower() for name in result_schema.names}
    escaped_names = [
        name.replace("`", "``") for name in keep if name.lower() not in result_names
    ]
    return F.struct(*[F.col(f"`{name}`") for name in escaped_names])


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with this library importable on the workers."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        # Python workers are reused, and NumPy can't allocate memory retained by Arrow's pool.
        pa.default_memory_pool().release_unused()

    add_library_to_worker_path(df.sparkSession)
    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Run ``applyInArrow`` with this library importable on workers. Group size must be bounded."""

    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    add_library_to_worker_path(df.sparkSession)
    return df.groupBy(key).applyInArrow(apply, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``SLICE_BYTES`` of ``column``. A larger value gets its own slice."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        for start, end in chunk_row_ranges(lengths_to_offsets(sizes), SLICE_BYTES):
            yield batch.slice(start, end - start)


def map_texts(
    documents_df: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply ``func`` to batches of UTF-8 texts, returning the ``keep`` and result columns."""
    result_schema = StructType.fromDDL(schema)
    input_df = documents_df.select(
        passthrough_struct(keep, result_schema).alias("carried"),
        text_bytes().alias("text"),
    )
    column_names = ["carried", *result_schema.names]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                [batch["carried"], *func(batch["text"])], column_names
            )

    mapped_df = map_batches(
        input_df, apply, StructType([input_df.schema["carried"], *result_schema])
    )
    return mapped_df.select("carried.*", *result_schema.names)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` to about ``batch_size`` rows without splitting groups.

    The caller must ensure that group size is bounded.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            combined = pa.concat_batches([*pending, batch.slice(start, batch_size)])
            last_group_start = runs(*[combined[key].to_numpy() for key in keys])[0][-1]
            if last_group_start:
                yield combined.slice(0, last_group_start)
            pending = [combined.slice(last_group_start)]
    yield from pending
