"""Round-trip tests for token files stored as byte or bit planes."""

import io
import itertools

import numpy as np
import pytest

from tests.llm.corpora import (
    WORD_BPE,
    create_corpus_df,
    unpack_token_ids,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
)
from tickgate.llm.plane_files import PLANES, PlaneReader, PlaneWriter, to_planes
from tickgate.llm.token_files import read_token_files, write_token_files


def write_token_stream(ids, planes, block_ids):
    stream = io.BytesIO()
    writer = PlaneWriter(stream, block_ids, planes, level=1)
    for doc_id, doc_tokens in enumerate(np.array_split(ids, 3)):
        writer.add(np.array([doc_id]), doc_tokens, np.array([0, len(doc_tokens)]))
    writer.finish()
    return stream


def test_to_planes_splits_ids_by_byte_or_bit():
    ids = np.array([0x0102, 0x0304, 0x0001])
    assert to_planes(ids, PLANES["byte"]).tolist() == [
        [2, 4, 1],
        [1, 3, 0],
        [0] * 3,
        [0] * 3,
    ]
    assert to_planes(ids, PLANES["bit"])[:3].tolist() == [
        [0b00100000],
        [0b10000000],
        [0b01000000],
    ]


@pytest.mark.parametrize("planes", PLANES.values())
@pytest.mark.parametrize("count", [0, 1, 100, 1001])
def test_reads_arbitrary_token_ranges(planes, count):
    ids = np.random.default_rng(count).integers(1 << 32, size=count, dtype=np.uint32)
    reader = PlaneReader(write_token_stream(ids, planes, block_ids=50))
    offsets = [0, count // 3, count // 2, count]
    for start, end in itertools.combinations_with_replacement(offsets, 2):
        assert reader.read(start, end).tolist() == ids[start:end].tolist()


@pytest.mark.parametrize("planes", PLANES.values())
def test_compresses_unused_high_bits(planes):
    ids = np.random.default_rng(0).integers(1 << 12, size=200_000, dtype=np.uint32)
    assert len(write_token_stream(ids, planes, 1 << 16).getvalue()) < 1.55 * len(ids)


def test_read_requires_only_requested_blocks_and_intact_footer():
    ids = np.arange(1000, dtype=np.uint32)
    data = write_token_stream(ids, PLANES["byte"], block_ids=100).getvalue()
    # Both files are intentionally corrupted.
    assert PlaneReader(io.BytesIO(bytes(50) + data[50:])).read(500, 502).tolist() == [
        500,
        501,
    ]
    with pytest.raises(ValueError, match="complete file"):
        PlaneReader(io.BytesIO(data[:-1]))


@pytest.mark.parametrize("planes", PLANES)
def test_documents_round_trip_in_order_across_files(spark, tmp_path, planes):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        *make_edge_case_rows(),
        *[(300 - n, generate_text(n, n)) for n in range(60)],
        (3, "again"),
    ]
    path = tmp_path / "with space 100%"
    documents_df = create_corpus_df(spark, [*rows, (None, "no id")])
    assert (
        write_token_files(documents_df, str(path), WORD_BPE, 2, planes, 1000).count()
        > 1
    )
    (path / "left-by-a-lost-task.planes").write_bytes(b"never read")

    rows.sort(key=lambda row: (row[0], row[1] or ""))
    expected_ids = [
        [*ids, 2] for ids in reference_token_ids(WORD_BPE, [text for _, text in rows])
    ]
    offsets = itertools.accumulate(map(len, expected_ids), initial=0)
    stored_rows = read_token_files(spark, str(path)).orderBy("start").collect()
    assert [(*row[:3], unpack_token_ids(row.ids)) for row in stored_rows] == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, offsets, expected_ids)
    ]


def test_empty_corpus_writes_no_token_files(spark, tmp_path):
    assert (
        write_token_files(
            create_corpus_df(spark, []), str(tmp_path), WORD_BPE, 2
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
