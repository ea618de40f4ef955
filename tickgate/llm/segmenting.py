"""Word segmentation of concatenated names, such as "cheappillsonline", with a unigram model.

The model is a word count table of any size. Each name's substrings are joined to this table, and
the Viterbi algorithm selects the most likely segmentation from the matches.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgate.llm.batches import map_batches
from tickgate.operators.rows import join_lookup

MAX_WORD_LENGTH = 24
# Maximum length of a DNS label.
MAX_NAME_LENGTH = 63

# An out-of-vocabulary word gets the probability of a word seen once, times this factor per letter.
_UNKNOWN_LETTER_PROBABILITY = 0.01


def extract_letter_runs(text: Column) -> Column:
    """Extract lowercased letter runs, splitting any that are too long. Null yields an empty array."""
    pattern = F.lit(rf"\p{{L}}{{1,{MAX_NAME_LENGTH}}}")
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), pattern, 0)


def count_words(df: DataFrame, text: Column) -> DataFrame:
    """Build a unigram model from a text column, returning each ``word`` and its ``count``."""
    return (
        df.select(F.explode(extract_letter_runs(text)).alias("word"))
        .groupBy("word")
        .count()
    )


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each distinct, non-empty ``name`` into its most likely ``words``.

    Both inputs are read twice.
    """
    total_count = word_counts.agg(F.sum("count")).first()[0] or 1
    names = names.select("name").filter(F.length("name") > 0).distinct()
    ends = names.select(
        F.xxhash64("name").alias("key"),
        "name",
        F.explode(F.sequence(F.lit(1), F.length("name"))).alias("end"),
    )
    starts = F.sequence(
        F.greatest(F.col("end") - MAX_WORD_LENGTH, F.lit(0)), F.col("end") - 1
    )
    word = F.substring("name", F.col("start") + 1, F.col("end") - F.col("start"))
    substrings = (
        ends.withColumn("start", F.explode(starts))
        .withColumn("word", word)
        .drop("name")
    )
    matches = join_lookup(
        substrings,
        word_counts.filter("count > 0").select("word", "count"),
        "word",
        "inner",
    )
    span = F.array("start", "end", "count")
    matches = matches.groupBy("key").agg(F.collect_list(span).alias("known"))

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["name"].to_pylist(), batch["known"].to_pylist())
            words = [
                viterbi_segment(name, spans or [], total_count) for name, spans in rows
            ]
            yield pa.record_batch({"name": batch["name"], "words": pa.array(words)})

    lattices = names.join(matches, F.xxhash64("name") == F.col("key"), "left").select(
        "name", "known"
    )
    return map_batches(lattices, segment_batches, "name string, words array<string>")


def viterbi_segment(
    name: str, word_spans: Iterable[list[int]], total_count: int
) -> list[str]:
    """Return a name's most likely segmentation, given the (start, end, count) of known words."""
    edges_by_end = defaultdict(list)
    for start, end, count in word_spans:
        edges_by_end[end].append((start, math.log(count / total_count)))
    best, best_unknown = [(0.0, 0)], (-math.inf, 0)
    for end in range(1, len(name) + 1):
        score, start = max(
            best_unknown, (best[-1][0] - math.log(total_count + 1), end - 1)
        )
        best_unknown = (score + math.log(_UNKNOWN_LETTER_PROBABILITY), start)
        best.append(
            max(
                [
                    best_unknown,
                    *[
                        (best[pos][0] + log_prob, pos)
                        for pos, log_prob in edges_by_end[end]
                    ],
                ]
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]
