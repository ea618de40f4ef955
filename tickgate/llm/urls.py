"""Classify pages by URL using explicit rules, falling back to a classifier when no rule matches.

The classifier is multinomial naive Bayes over the words in the host and path. Names are segmented
into words, so training on "casino-win" also generalises to "wincasinonow". The weights are stored
in a DataFrame, so the vocabulary can be arbitrarily large.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickgate.llm.batches import passthrough_struct
from tickgate.llm.segmenting import extract_letter_runs, segment_names
from tickgate.operators.rows import join_lookup
from tickgate.workspace import materialized

ALLOW, BLOCK = "allow", "block"

VERDICT_SCHEMA = (
    "host string, path string, rule string, verdict string, log_odds double"
)

_SMOOTHING = 0.1
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlClassifier:
    """Models the log odds of blocking as a ``prior`` plus per-word ``weights``.

    ``weights`` has the columns ``word`` and ``weight``.
    """

    word_counts: DataFrame
    weights: DataFrame
    prior: float

    @classmethod
    def train(cls, examples: DataFrame, word_counts: DataFrame) -> "UrlClassifier":
        """Train on all (``url``, ``blocked``) rows; ``word_counts`` is the unigram model.

        Rows with a null label are ignored. Word weights are zero unless both classes are present.
        """
        labelled_df = examples.select(*extract_host_and_path(), "blocked").dropna()
        labelled_df = materialized(
            labelled_df.groupBy("host", "path", "blocked").count()
        )
        blocked_count = F.sum(F.col("count") * F.col("blocked").cast("int"))
        class_counts = blocked_count.alias("bad"), (
            F.sum("count") - blocked_count
        ).alias("good")
        counts_df = materialized(
            _words(labelled_df, word_counts).groupBy("word").agg(*class_counts)
        )
        n_blocked, n_allowed = (
            count or 0 for count in labelled_df.agg(*class_counts).first()
        )
        smoothed = [F.col(name) + _SMOOTHING for name in ("bad", "good")]
        totals = counts_df.agg(*map(F.sum, smoothed)).first()
        if n_blocked and n_allowed and all(totals):
            weight = F.log(smoothed[0] / totals[0]) - F.log(smoothed[1] / totals[1])
        else:
            weight = F.lit(0.0)
        prior = math.log((n_blocked + 1) / (n_allowed + 1))
        return cls(word_counts, counts_df.select("word", weight.alias("weight")), prior)

    def evidence(self, urls: DataFrame) -> DataFrame:
        """Sum word weights into ``evidence`` for each URL key (``address``) with a known word."""
        words_df = _words(urls.select("host", "path").distinct(), self.word_counts)
        weighted_df = join_lookup(words_df, self.weights, "word", "inner")
        return weighted_df.groupBy("address").agg(F.sum("weight").alias("evidence"))


def extract_host_and_path(url_col: str = "url") -> tuple[Column, Column]:
    """Extract a URL's ``host`` (ASCII-lowercased) and ``path``. Both are empty without ``://``."""
    host, path = (
        F.regexp_extract(F.coalesce(url_col, F.lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def contains_keyword(keywords: Sequence[str], url_col: str = "url") -> Column:
    """Check for a whole-word keyword match in a URL's host or path, for use as a seed label."""
    return F.arrays_overlap(
        extract_letter_runs(F.concat(*extract_host_and_path(url_col))),
        F.lit(list(keywords)),
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    classifier: UrlClassifier,
    passthrough_cols: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Return the ``host``, ``path``, longest matching ``rule`` and ``verdict`` for each ``url``.

    If no rule matches, the URL is blocked when the classifier's ``log_odds`` are positive. Block
    rules win ties between rules of equal length. A null or malformed URL has an empty host and
    path, so it is classified by the prior. Every row is classified, including duplicates.
    """
    result_schema = StructType.fromDDL(VERDICT_SCHEMA)
    urls_df = pages.select(
        passthrough_struct(passthrough_cols, result_schema).alias("carried"),
        *extract_host_and_path(),
    )
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
        )
    ]
    best_match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    log_odds = F.zeroifnull("evidence") + classifier.prior
    return join_lookup(
        urls_df.select("*", _url_key()), classifier.evidence(urls_df), "address"
    ).select(
        "carried.*",
        "host",
        "path",
        best_match[0].alias("rule"),
        F.coalesce(best_match[1], F.when(log_odds > 0, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        log_odds.alias("log_odds"),
    )


def _url_key() -> Column:
    """Hash ``host`` and ``path`` to a compact join key, as they may be long and have many words."""
    return F.unhex(F.md5(F.concat("host", "path"))).alias("address")


def _words(urls: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Explode host and path into one row per ``word``, segmenting each distinct name only once."""
    name = F.explode(extract_letter_runs(F.concat("host", "path"))).alias("name")
    exploded_df = urls.select("*", _url_key()).select("*", name).drop("host", "path")
    names_df = materialized(exploded_df.select("name").distinct())
    segmented_df = materialized(segment_names(names_df, word_counts))
    return join_lookup(exploded_df, segmented_df, "name", "inner").withColumn(
        "word", F.explode("words")
    )
