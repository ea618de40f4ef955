"""Audits of topic messages: batch outcomes, offset ranges and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgate.functions.text import parse_json
from tickgate.functions.times import round_down
from tickgate.ingest.messages import decode
from tickgate.operators.series import Series
from tickgate.quality.gate import QualityGate
from tickgate.schemas import PRICES, TEXT_FIELDS

OFFSETS_PER_CHUNK = 10_000

_JSON_STRING = r'(?s)"([^"\\]*(?:\\.[^"\\]*)*+"?)'
_STRING_MARK = "s"


def build_batch_ledger(
    messages: DataFrame, triggers: DataFrame, gate: QualityGate
) -> DataFrame:
    """Count received, parsed and loaded rows for each batch in ``triggers`` or ``messages``."""
    batch_stats = gate.judge(gate.tally(decode(messages)))
    batches = batch_stats.join(triggers.select("batch_id"), "batch_id", "full")
    outcome = (
        F.when(F.col("received") == 0, "empty")
        .when(F.col("bars") == 0, "no_bars")
        .when(F.col("passed"), "loaded")
        .otherwise("blocked")
    )
    return batches.fillna(0, ["received", "bars"]).select(
        "batch_id",
        "received",
        F.col("bars").alias("parsed"),
        F.when(F.col("passed"), F.col("bars")).otherwise(0).alias("loaded_rows"),
        outcome.alias("outcome"),
    )


def summarize_offset_ranges(messages: DataFrame) -> DataFrame:
    """Summarize consumed and skipped offsets and out-of-order messages per partition and batch."""
    offsets = messages.select(
        "partition_id",
        "message_offset",
        "batch_id",
        "sent_at",
        round_down(F.col("message_offset"), OFFSETS_PER_CHUNK).alias("chunk"),
    )
    lagged = Series(["partition_id"], ["message_offset"], "chunk").with_previous(
        offsets, "message_offset", "sent_at"
    )
    skipped = F.col("message_offset") - F.col("previous.message_offset") - 1
    return lagged.groupBy("partition_id", "batch_id").agg(
        F.count("*").alias("messages"),
        F.min("message_offset").alias("first_offset"),
        F.max("message_offset").alias("last_offset"),
        F.sum(F.coalesce(skipped, F.lit(0))).alias("skipped_offsets"),
        F.count_if(F.col("sent_at") < F.col("previous.sent_at")).alias("out_of_order"),
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report each observed top-level field and JSON type, and whether the schema expects it.

    "1.5" and 1.5 are indistinguishable when parsed as strings. Every JSON string is therefore
    prefixed with a marker before parsing, so each value's first character identifies its type.
    """
    marked_json = F.regexp_replace(
        F.col("value").cast("string"), _JSON_STRING, f'"{_STRING_MARK}$1'
    )
    fields = F.transform(
        F.map_entries(parse_json(marked_json, "map<string, string>")),
        lambda entry: F.struct(
            F.substr(entry["key"], F.lit(2)).alias("field_name"),
            _json_type(F.substring(entry["value"], 1, 1)).alias("json_type"),
        ),
    )
    name = F.col("field_name")
    json_type = F.col("json_type")
    is_expected = (name.isin(*TEXT_FIELDS) & (json_type == "string")) | (
        name.isin(*PRICES) & (json_type == "number")
    )
    return (
        messages.select("batch_id", F.inline(F.array_distinct(fields)))
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
        .withColumn("expected", is_expected)
    )


def _json_type(first_char: Column) -> Column:
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == _STRING_MARK, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
