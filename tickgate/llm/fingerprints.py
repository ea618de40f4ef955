"""Document fingerprinting with consistent weighted sampling (Ioffe, 2010) in pure Spark SQL.

Each sample selects a term and a quantized weight. The probability that two documents agree on a
sample equals their weighted Jaccard similarity: the sum of minimum weights over the sum of maximum
weights. Random draws are hashes of the term and sample index, so nothing needs to be broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgate.operators.rows import with_computed

SAMPLES = 32

# Number of hexadecimal digits per sample.
_DIGITS = 6
_DRAW_BITS = 21
_SCORE_STEPS = float(1 << 28)


def fingerprint_documents(
    documents: DataFrame, keys: Sequence[str] = ("doc_id",), num_samples: int = SAMPLES
) -> DataFrame:
    """Compute a ``fingerprint`` of each ``text``, weighting lowercased words by term frequency.

    Null texts and texts without words share a dedicated fingerprint. Returns one row per value of
    ``keys``, including null. If several rows share a key, each word uses its maximum count.
    Words are counted within each row and sampled in a partial aggregate, so they are not shuffled.
    """
    text = F.lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    words = F.array_remove(F.split(text, r"\s+"), "")
    terms = F.sort_array(F.transform(words, lambda word: F.xxhash64(word)))
    rows = with_computed(
        documents.select(F.struct(*keys).alias("owner"), "text"), "terms", terms
    )

    def term_at(index: Column) -> Column:
        return F.get("terms", index)

    indices = F.sequence(F.lit(0), F.size("terms"))
    bounds = F.filter(
        indices, lambda n: (n == 0) | ~term_at(n).eqNullSafe(term_at(n - 1))
    )
    runs = with_computed(rows, "bounds", bounds).select(
        "*",
        F.posexplode_outer(F.slice("bounds", 2, F.size("bounds"))).alias("run", "end"),
    )
    term_weights = runs.select(
        "owner",
        term_at(F.col("end") - 1).alias("term"),
        (F.col("end") - F.get("bounds", "run")).alias("weight"),
    )
    return fingerprint_terms(term_weights, ["owner"], num_samples).select(
        "owner.*", "fingerprint"
    )


def fingerprint_terms(
    term_weights: DataFrame, keys: Sequence[str], num_samples: int = SAMPLES
) -> DataFrame:
    """Compute a ``fingerprint`` per ``keys`` group from (``term``, real-valued ``weight``) rows.

    Rows without a finite positive weight are ignored. A repeated term uses its maximum weight.
    """
    weight = F.col("weight").cast("double")
    log_weight = F.when(weight < float("inf"), F.log(weight))
    rows = term_weights.select(
        *keys, F.xxhash64("term").alias("term"), log_weight.alias("log_weight")
    )
    minhashes = [
        F.min(_candidate(F.col("term"), F.col("log_weight"), n))
        for n in range(num_samples)
    ]
    hex_samples = [
        F.lpad(
            F.hex(F.coalesce(sample, F.lit(0)).bitwiseAND(16**_DIGITS - 1)),
            _DIGITS,
            "0",
        )
        for sample in minhashes
    ]
    return rows.groupBy(*keys).agg(F.lower(F.concat(*hex_samples)).alias("fingerprint"))


def fingerprint_similarity(
    left: Column | str, right: Column | str, num_samples: int = SAMPLES
) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""
    starts = range(1, num_samples * _DIGITS, _DIGITS)
    matches = [
        F.substring(left, n, _DIGITS) == F.substring(right, n, _DIGITS) for n in starts
    ]
    return sum(is_match.cast("int") for is_match in matches) / num_samples


def _candidate(term: Column, log_weight: Column, sample_index: int) -> Column:
    """Encode a term's sample candidate, with its score in the high bits and hash in the low bits.

    Using a single integer lets Spark find the minimum with a code-generated hash aggregate.
    """
    hash_a, hash_b = (F.xxhash64(term, F.lit(2 * sample_index + n)) for n in range(2))
    step = -F.log(_uniform(hash_a, 0) * _uniform(hash_a, 1))
    scale = -F.log(_uniform(hash_b, 0) * _uniform(hash_b, 1))
    shift = _uniform(hash_a, 2)
    level = F.floor(log_weight / step + shift)
    log_score = F.log(scale) - step * (level - shift + 1)
    sample_hash = F.xxhash64(hash_b, level).bitwiseAND(16**_DIGITS - 1)
    return F.shiftleft(F.floor(log_score * _SCORE_STEPS), 4 * _DIGITS).bitwiseOR(
        sample_hash
    )


def _uniform(hash_bits: Column, field_index: int) -> Column:
    """Return a Uniform(0, 1) draw from one of a hash's three bit fields.

    The negative log of the product of two draws follows Gamma(2, 1).
    """
    draw = F.shiftrightunsigned(hash_bits, field_index * _DRAW_BITS).bitwiseAND(
        (1 << _DRAW_BITS) - 1
    )
    return (draw + 0.5) * 2.0**-_DRAW_BITS
