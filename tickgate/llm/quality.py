"""Train a quality classifier on labeled documents and use it to score and filter a corpus."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgate.llm.arrays import to_list_array
from tickgate.llm.batches import map_texts
from tickgate.llm.subwords import Features, SubwordModel
from tickgate.operators.rows import ensure_parallelism

MAX_TRAINING_ROWS = 4096
THRESHOLD = 0.7

_FEATURES_SCHEMA = "buckets array<int>, shares array<float>"


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> SubwordModel:
    """Train a model on the full text of at most ``max_rows`` documents, sampled by hash.

    ``labels`` must contain ``doc_id`` and the column named by ``label_col``. Labels other than 0
    and 1 are ignored, and the minimum is used if a document has several. With no valid labels,
    the model scores every text 0.5.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid_labels = (
        valid_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sample = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    labeled_texts = documents.select("doc_id", "text").join(
        F.broadcast(sample), "doc_id"
    )
    labeled_texts = labeled_texts.groupBy("doc_id", "label").agg(
        F.min("text").alias("text")
    )

    def extract_features(batch: pa.Array) -> list[pa.Array]:
        buckets, weights, offsets = Features.of(batch).shares()
        return [to_list_array(buckets, offsets), to_list_array(weights, offsets)]

    features = map_texts(
        labeled_texts, extract_features, _FEATURES_SCHEMA, keep=["doc_id", "label"]
    ).toArrow()
    rows = sorted(zip(*features.columns), key=lambda row: row[0].as_py())
    return SubwordModel.train(
        [
            (buckets.values.to_numpy(), weights.values.to_numpy(), label.as_py())
            for _, label, buckets, weights in rows
        ]
    )


def score_quality(
    documents: DataFrame, model: SubwordModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute each row's ``score``, the probability of label 1, using only its full text.

    Null and empty texts are scored from the model's bias terms alone. Scoring needs no shuffle,
    and the broadcast model has a fixed size of 4 MB.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> list:
        return [broadcast_model.value.probabilities(texts)[:, 1].copy()]

    return map_texts(ensure_parallelism(documents), score_batch, "score double", keep)


def filter_by_quality(
    documents: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score at least ``threshold``, with all columns unchanged."""
    wrapped = documents.select(F.struct("*").alias("document"), "text")
    scored = score_quality(wrapped, model, ["document"])
    return scored.filter(F.col("score") >= threshold).select("document.*")
