"""Read and write a corpus as binary token id files in the :mod:`tickgate.llm.plane_files` format.

Each task writes one ``doc_id`` range to a uniquely named file. Spark commits a manifest of the
files from successful tasks, and readers rely only on that manifest, so orphan files from failed or
retried tasks are never read. The directory must be on a file system accessible to both Spark and
Arrow, such as a shared mount, HDFS or S3.
"""

import itertools
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickgate.llm.arrays import to_binary_array, chunk_row_ranges
from tickgate.llm.batches import map_batches, slice_batches, text_bytes
from tickgate.llm.plane_files import PLANES, PlaneReader, PlaneWriter
from tickgate.llm.tokenizing import load_tokenizer
from tickgate.sources.files import Folder

BLOCK_IDS = 1 << 16

MANIFEST_SCHEMA = (
    "file string, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint, "
    "n_bytes bigint"
)
STORED_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

_IDS_PER_READ = 1 << 21


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    planes: str = "byte",
    ids_per_block: int = BLOCK_IDS,
    compression_level: int = 1,
) -> DataFrame:
    """Write each document's token ids, followed by ``end_id``, and return the manifest.

    ``planes`` is ``"byte"`` or ``"bit"``, and ``path`` must not already contain a manifest.
    Documents are sorted by ``doc_id``. Rows with a duplicate ``doc_id`` are all written, ordered by
    text, and rows with a null ``doc_id`` are dropped. Null or empty text yields only ``end_id``.
    """
    folder = Folder(documents.sparkSession, path)
    folder.create()
    base_uri = folder.path
    plane_count = PLANES[planes]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sliced_batches = slice_batches(batches)
        if (first_batch := next(sliced_batches, None)) is None:
            return
        file_name = f"{first_batch['doc_id'][0].as_py():020d}-{uuid.uuid4().hex}.planes"
        fs, file_path = _resolve_uri(f"{base_uri}/{file_name}")
        with fs.open_output_stream(file_path) as stream:
            writer = PlaneWriter(stream, ids_per_block, plane_count, compression_level)
            for batch in itertools.chain([first_batch], sliced_batches):
                ids, offsets = load_tokenizer(tokenizer_path).encode(
                    batch["text"], end_id
                )
                writer.add(batch["doc_id"].to_numpy(), ids, offsets)
            writer.finish()
        yield _build_manifest_entry(base_uri, file_name)

    texts_df = documents.select(
        F.col("doc_id").cast("bigint"), text_bytes().alias("text")
    ).dropna()
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    map_batches(sorted_df, write_partition, MANIFEST_SCHEMA).write.parquet(
        folder / "manifest"
    )
    return read_manifest(documents.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file, adding ``start``, the file's global token offset."""
    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(
        Folder(spark, path) / "manifest"
    )
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("first_doc_id"))
    return manifest_df.withColumn("start", cumulative_tokens - F.col("n_tokens"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each stored document's token ``ids`` and its global token offset, ``start``."""
    base_uri = Folder(spark, path).path

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_stored_documents(
                    f"{base_uri}/{entry['file']}", entry["start"]
                )

    files_df = read_manifest(spark, path).select("file", "start")
    return map_batches(
        files_df.repartition(max(1, files_df.count())),
        read_partition,
        STORED_DOCUMENT_SCHEMA,
    )


def _build_manifest_entry(base_uri: str, file_name: str) -> pa.RecordBatch:
    """Build a manifest entry by reading back the written file."""
    fs, file_path = _resolve_uri(f"{base_uri}/{file_name}")
    with fs.open_input_file(file_path) as stream:
        reader = PlaneReader(stream)
        entry = {
            "file": file_name,
            "first_doc_id": reader.doc_ids[0],
            "last_doc_id": reader.doc_ids[-1],
            "n_documents": len(reader.doc_ids),
            "n_tokens": reader.starts[-1],
            "n_bytes": stream.size(),
        }
    return pa.RecordBatch.from_pylist([entry])


def _read_stored_documents(uri: str, token_offset: int) -> Iterator[pa.RecordBatch]:
    fs, file_path = _resolve_uri(uri)
    with fs.open_input_file(file_path) as stream:
        reader = PlaneReader(stream)
        for first, end in chunk_row_ranges(reader.starts, _IDS_PER_READ):
            starts = reader.starts[first : end + 1]
            yield pa.record_batch(
                {
                    "doc_id": reader.doc_ids[first:end],
                    "start": token_offset + starts[:-1],
                    "n_tokens": np.diff(starts),
                    "ids": to_binary_array(
                        reader.read(starts[0], starts[-1]), starts - starts[0]
                    ),
                }
            )


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))
