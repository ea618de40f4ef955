"""Test that each corpus pipeline stage takes effect and leaves clean documents unchanged."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import create_df
from tests.llm.corpora import (
    BYTE_BPE,
    create_corpus_df,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
)
from tickgate.workspace import materialized


def write_input_tables(spark, data_dir, rows, labels):
    docs_df = create_corpus_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    create_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return docs_df


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean = {n: generate_text(150, n) for n in range(20)}
    low_quality = {
        n: generate_text(150, n).upper().replace(" ", "$$$ ") for n in range(20, 30)
    }
    duplicates = {
        30: clean[0],
        31: f"{clean[1]} kalo",
        32: f"{generate_text(100, 32)}.{clean[2][:400]}.",
    }
    labels = [(n, int(n in clean)) for n in range(5, 26)]
    docs_df = input_df = write_input_tables(
        spark, tmp_path, (clean | low_quality | duplicates).items(), labels
    )

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialized(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        assert docs_df.filter("n_chars != length(text)").isEmpty()
        stage_outputs.append(dict(docs_df.select("doc_id", "text").collect()))
    final_texts = clean | {32: f"{generate_text(100, 32)}.."}
    assert stage_outputs == [
        clean | duplicates,
        clean | {32: duplicates[32]},
        final_texts,
    ]

    pieces = (
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "length").collect()
    )
    lengths = [
        len(ids) + 1 for ids in reference_token_ids(BYTE_BPE, final_texts.values())
    ]
    assert dict(pieces) == dict(zip(final_texts, lengths))


@pytest.mark.parametrize(
    "rows",
    [[], [*make_edge_case_rows(), (None, None), (3, "one")]],
    ids=["none", "odd"],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path, rows):
    docs_df = write_input_tables(spark, tmp_path, rows, [(8, 1)])
    counts = [
        stage(spark, docs_df, str(tmp_path)).count()
        for _, stage in corpus_pipeline.STAGES
    ]
    assert all(counts) if rows else not any(counts)
