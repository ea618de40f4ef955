"""Test the quality classifier on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpora import create_corpus_df, make_edge_case_rows, generate_text
from tickgate.llm.plans import classify_quality, read_table
from tickgate.llm.quality import filter_by_quality, score_quality, train_classifier
from tickgate.llm.subwords import BUCKETS, Features

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_low_quality_text(seed):
    return generate_text(40, seed).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_text(40, n) if n % 2 else make_low_quality_text(n) for n in range(60)
    ]
    labels = [(n, n % 2) for n in range(60)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (99, 0),
        (60, 7),
    ]
    return train_classifier(
        create_corpus_df(spark, [*texts, None]),
        create_df(spark, labels, LABEL_SCHEMA),
        max_rows=40,
    )


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path, folders):
    labels_df = read_table(spark, folders["sample"], "labels")
    scores_df = classify_quality(spark, folders["sample"])
    held_out = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    for label in (0, 1):
        is_correct = [
            row.predicted == label for row in held_out if row.quality == label
        ]
        assert len(is_correct) >= 5 and np.mean(is_correct) >= 0.9

    is_held_out = F.col("doc_id").isin([row.doc_id for row in held_out]).cast("int")
    flipped_labels_df = labels_df.withColumn(
        "quality", F.col("quality").bitwiseXOR(is_held_out)
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = read_table(spark, folders["sample"], "documents").select("doc_id", "text")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(classify_quality(spark, str(tmp_path)), scores_df)


def test_training_and_scoring_features_match():
    features = Features.of(pa.array([text or "" for _, text in make_edge_case_rows()]))
    weights = np.random.default_rng(0).normal(size=BUCKETS)
    buckets, frequencies, offsets = features.shares()
    means = [
        part.sum() for part in np.split(frequencies * weights[buckets], offsets[1:-1])
    ]
    assert features.mean(weights) == pytest.approx(means, abs=1e-6)
    # "one" yields a word unigram, a start-of-text word bigram, four subword bigrams and three trigrams.
    assert features.counts[3] == 9


def test_scores_edge_case_rows_and_long_texts_without_truncation(spark, model):
    rows = [
        *make_edge_case_rows(),
        (None, "x"),
        (3, "one"),
        (50, f"{generate_text(3000)} {make_low_quality_text(1) * 300}"),
    ]
    scores = score_quality(create_corpus_df(spark, rows), model).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    score_by_id = dict(scores)
    assert (
        score_by_id[0] == score_by_id[1] == score_by_id[2]
        and score_by_id[50] < 0.3
        and score_by_id[7] > 0.7
    )


def test_filter_keeps_high_quality_documents_unchanged(spark, model):
    docs_df = create_corpus_df(
        spark, [generate_text(30, 100), make_low_quality_text(101)]
    )
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df, docs_df.filter("doc_id = 0"))


def test_handles_empty_training_and_scoring_input(spark):
    untrained_model = train_classifier(
        create_corpus_df(spark, []), create_df(spark, [], LABEL_SCHEMA)
    )
    assert_rows_equal(
        score_quality(create_corpus_df(spark, ["text", None]), untrained_model),
        [(0, 0.5), (1, 0.5)],
    )
    assert score_quality(create_corpus_df(spark, []), untrained_model).collect() == []
