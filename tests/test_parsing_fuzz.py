"""Fuzz tests comparing Spark's JSON parsing with Python's on thousands of mutated payloads."""

import json
import random
from collections import Counter

from tests import helpers
from tests.helpers import (
    INF,
    NAN,
    assert_rows_equal,
    make_bar,
    make_series_entry,
    create_df,
    message,
    to_float32,
    response,
)
from tickgate import schemas
from tickgate.ingest.messages import decode
from tickgate.ingest.quotes import (
    HEADER_FIELD,
    PRICE_FIELDS,
    SERIES_FIELD,
    audit_responses,
    flatten_responses,
)
from tickgate.quality.topic_audits import detect_schema_drift
from tickgate.schemas import PRICES

EDGE_CASE_VALUES = [None, True, 7, -1.5, NAN, -INF, "", "x", '"}', "\\"]
EDGE_CASE_VALUES += [[], [{"a": [1]}], {}, {"a": {}}]
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


def mutate_json(rng, value):
    """Return ``value`` with fields randomly replaced by edge cases, dropped, added or reordered."""
    if rng.random() < 0.06:
        return rng.choice(EDGE_CASE_VALUES)
    if not isinstance(value, dict):
        return value
    fields = [
        (name, mutate_json(rng, item))
        for name, item in value.items()
        if rng.random() > 0.03
    ]
    if rng.random() < 0.1:
        fields.append((rng.choice(["extra", "", 'é"']), rng.choice(EDGE_CASE_VALUES)))
        rng.shuffle(fields)
    return dict(fields)


def generate_fuzzed_json(original, count=3_000):
    rng = random.Random(0)
    for _ in range(count):
        text = json.dumps(mutate_json(rng, original), indent=rng.choice([None, 1]))
        yield text[: rng.randrange(len(text))] if rng.random() < 0.1 else text


def as_object(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def reference_parse_price(metrics, field_name):
    try:
        return (
            None
            if isinstance(metrics[field_name], bool)
            else float(metrics[field_name])
        )
    except (KeyError, TypeError, ValueError):
        return None


def test_response_parsing_matches_python_reference(spark):
    original = {
        HEADER_FIELD: {"a": "x", "b": "AAA"},
        SERIES_FIELD: {d: make_series_entry(d) for d in "123"},
    }
    payloads = list(generate_fuzzed_json(original))
    outcomes = []
    bars = []
    for response_id, body in enumerate(map(as_object, payloads)):
        header = (body or {}).get(HEADER_FIELD)
        series = (body or {}).get(SERIES_FIELD)
        if body is None:
            outcomes.append("bad_json")
        elif not isinstance(header, dict) or [*header.values(), None, None][1] is None:
            outcomes.append("no_symbol")
        elif not isinstance(series, dict):
            outcomes.append("no_series")
        else:
            outcomes.append("ok" if series else "empty_series")
            for date, metrics in series.items():
                bars.append(
                    (
                        response_id,
                        date,
                        *[
                            reference_parse_price(metrics, m)
                            for m in PRICE_FIELDS.values()
                        ],
                    )
                )

    responses_df = create_df(
        spark,
        map(response, range(len(payloads)), payloads),
        schemas.QUOTE_RESPONSE_SCHEMA,
    )
    assert len(set(outcomes)) == 5
    assert_rows_equal(
        audit_responses(responses_df).select("response_id", "outcome"),
        enumerate(outcomes),
    )
    assert_rows_equal(
        flatten_responses(responses_df).select("response_id", "date", *PRICES), bars
    )


def test_message_parsing_matches_python_reference(spark):
    payloads = list(generate_fuzzed_json(make_bar(price=0.1)))
    expected = []
    type_counts = Counter()
    for offset, payload in enumerate(payloads):
        fields = as_object(payload) or {}
        field_types = {
            name: JSON_TYPES.get(type(value), "number")
            for name, value in fields.items()
        }
        prices = [
            to_float32(fields[p]) if field_types.get(p) == "number" else None
            for p in PRICES
        ]
        expected.append((offset, fields.get("symbol") is None, *prices))
        type_counts.update(field_types.items())

    messages_df = create_df(
        spark,
        [message(n, p.encode()) for n, p in enumerate(payloads)],
        schemas.MESSAGE_SCHEMA,
    )
    assert_rows_equal(
        decode(messages_df).selectExpr("message_offset", "symbol IS NULL", *PRICES),
        expected,
    )
    drift_df = detect_schema_drift(messages_df).select(
        "field_name", "json_type", "messages"
    )
    assert_rows_equal(
        drift_df, [(*field, count) for field, count in type_counts.items()]
    )


def test_rejects_trailing_content_in_responses_and_malformed_strings_in_messages(spark):
    valid_body = helpers.make_response_body("AAA", {"d": make_series_entry()})
    suffixes = [', "x": 1', ",{}", ',{"_seal":0}]', "]", "}"]
    responses_df = create_df(
        spark,
        [response(1, valid_body + s) for s in suffixes],
        schemas.QUOTE_RESPONSE_SCHEMA,
    )
    assert_rows_equal(
        audit_responses(responses_df).select("outcome"), [("bad_json",)] * len(suffixes)
    )

    fragments = [
        '"\\q}',
        '"\n}',
        '"\\u12}',
        '"\\"\\u00e9' + "x" * 100_000 + '","open":"mistyped"}',
    ]
    messages = [
        message(n, f'{{"symbol":"A","id":{fragment}'.encode())
        for n, fragment in enumerate(fragments)
    ]
    decoded_df = decode(create_df(spark, messages, schemas.MESSAGE_SCHEMA)).select(
        "message_offset", "symbol"
    )
    assert_rows_equal(decoded_df, enumerate([None, None, None, "A"]))


def test_price_string_with_embedded_quotes_parses_as_null(spark):
    series = {
        "bare": make_series_entry(NAN),
        "text": make_series_entry("NaN"),
        "quoted": make_series_entry('"NaN"'),
    }
    responses_df = create_df(
        spark,
        [response(1, helpers.make_response_body("AAA", series))],
        schemas.QUOTE_RESPONSE_SCHEMA,
    )
    expected = [("bare", NAN), ("text", NAN), ("quoted", None)]
    assert_rows_equal(flatten_responses(responses_df).select("date", "close"), expected)
