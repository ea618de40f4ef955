"""Tests for response flattening, message encoding and decoding, and publishing."""

import json
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    time_after_open,
    make_response_body,
    connect_duckdb,
    make_series_entry,
    create_df,
    response,
    collect_sorted_rows,
)
from tickgate import schemas
from tickgate.ingest.changes import SentBars
from tickgate.ingest.messages import MESSAGE_FIELDS, dead_letters, decode, encode_bar
from tickgate.ingest.producer import WITHHELD_SCHEMA, produce, send_bars
from tickgate.ingest.quotes import audit_responses, flatten_responses, sendable_bars
from tickgate.operators.series import Series
from tickgate.plans import producer
from tickgate.plans.producer_sql import NEW_AND_REVISED_BARS
from tickgate.plans.run import PlanRun
from tickgate.plans.shared_sql import BAR_LIST, FLATTENED, PRICE_LIST
from tickgate.schemas import BAR_FIELDS, PRICES
from tickgate.sources.tables import Table
from tickgate.sources.topics import FolderTopic

SENDABLE_SQL = f"WITH {FLATTENED} SELECT symbol, date, {PRICE_LIST} FROM sendable"


def responses(spark, *payloads):
    return create_df(
        spark, map(response, range(99), payloads), schemas.QUOTE_RESPONSE_SCHEMA
    )


@pytest.fixture
def cut_up(monkeypatch):
    """Capture the (symbol, date) key of every bar whose duplicates are split into ranges."""
    original_split = Series.cut_into_ranges
    split_keys = set()

    def split_spy(series, df):
        split_keys.update(collect_sorted_rows(df, "symbol", "date"))
        return original_split(series, df)

    monkeypatch.setattr(Series, "cut_into_ranges", split_spy)
    return split_keys


def test_symbol_is_second_header_value_regardless_of_key(spark):
    headers = [
        '{"z": "x", "code": "AAA", "a": "y"}',
        '{"a": 1, "a": 2, "b": "old", "b": "BBB"}',
    ]
    series = json.dumps({"d": make_series_entry()}, indent=2)
    payloads = [
        f'{{"Time Series (5min)": {series}, "Meta Data": {h}}}' for h in headers
    ]
    assert collect_sorted_rows(
        flatten_responses(responses(spark, *payloads)), "symbol"
    ) == [("AAA",), ("BBB",)]


def test_flatten_isolates_invalid_entries_and_keeps_last_duplicate_key(spark):
    series = {
        "x": make_series_entry("1"),
        "b": make_series_entry("2", low="1,5"),
        "c": [1],
        "X": make_series_entry(3),
        "a": None,
    }
    responses_df = responses(
        spark, make_response_body("AAA", series).replace('"X"', '"x"')
    )
    assert_rows_equal(
        flatten_responses(responses_df).select("date", "open", "low", "bad_price"),
        [
            ("x", 3.0, 3.0, False),
            ("b", 2.0, None, True),
            *[(d, None, None, True) for d in "ca"],
        ],
    )
    assert_rows_equal(audit_responses(responses_df), [(0, "ok", 4, 3, False)])


def test_producer_withholds_unparseable_records_and_is_idempotent_per_load(
    spark, tmp_path
):
    series = {
        "junk date": make_series_entry("-1.5"),
        "unreadable": make_series_entry(high=None),
    }
    responses_df = responses(
        spark,
        make_response_body("AAA", series),
        "<html>",
        make_response_body("AAA", {}),
        make_response_body("AAA", series),
    )
    topic = FolderTopic(spark, tmp_path / "topic")
    withheld = Table(spark, tmp_path / "w", WITHHELD_SCHEMA)
    assert [produce(responses_df, topic, withheld, "same-load") for _ in range(2)] == [
        2,
        2,
    ]

    sent = [json.loads(row.value) for row in topic.read().collect()]
    assert [tuple(message) for message in sent] == [MESSAGE_FIELDS] * 2
    assert {(m["date"], m["open"]) for m in sent} == {("junk date", -1.5)}
    assert sent[0]["id"] != sent[1]["id"]
    errors = ["bad_price", "bad_json", "empty_series", "bad_price"]
    assert collect_sorted_rows(withheld.read(), "response_id", "error") == list(
        enumerate(errors)
    )


def test_change_detection_matches_sql_when_skewed_symbols_are_split(
    spark, tmp_path, folders
):
    sent_bars = SentBars(spark, tmp_path, bars_per_task=12)
    for batch_df in PlanRun(spark, folders["odd"]).deliveries("quote_responses"):
        sent_bars.record_changes(sendable_bars(batch_df))
    sent_df = sent_bars.table.read().select(
        "response_id", "date", "symbol", *PRICES, "reason"
    )
    assert_matches_sql(sent_df.toArrow(), NEW_AND_REVISED_BARS, folders["odd"])


def test_change_detection_matches_sql_when_every_duplicated_bar_is_split(
    spark, tmp_path, folders, cut_up
):
    sent_bars = SentBars(spark, tmp_path, bars_per_task=1)
    for batch_df in PlanRun(spark, folders["odd"]).deliveries("quote_responses"):
        sent_bars.record_changes(sendable_bars(batch_df))
    assert cut_up
    sent_df = sent_bars.table.read().select(
        "response_id", "date", "symbol", *PRICES, "reason"
    )
    assert_matches_sql(sent_df.toArrow(), NEW_AND_REVISED_BARS, folders["odd"])


def test_only_skewed_bar_keys_are_split_into_ranges(spark, tmp_path, cut_up):
    skewed_date = str(time_after_open(0))
    other_dates = [str(time_after_open(5 * n)) for n in range(1, 9)]
    series = [
        {skewed_date: make_series_entry(price), date: make_series_entry()}
        for price, date in zip("11222311", other_dates)
    ]
    bars = sendable_bars(
        responses(spark, *[make_response_body("AAA", entries) for entries in series])
    )
    sent_bars = SentBars(spark, tmp_path, bars_per_task=3)
    sent_bars.record_changes(bars.filter("response_id < 4"))
    sent_bars.record_changes(bars)
    assert cut_up == {("AAA", skewed_date)}
    new = [(n, date, "new") for n, date in [(0, skewed_date), *enumerate(other_dates)]]
    revised = [(n, skewed_date, "revised") for n in (2, 5, 6)]
    assert_rows_equal(
        sent_bars.table.read().select("response_id", "date", "reason"), new + revised
    )


def test_symbol_with_many_bars_but_few_duplicates_is_not_split(spark, tmp_path, cut_up):
    payload = make_response_body(
        "AAA", {str(time_after_open(5 * n)): make_series_entry() for n in range(8)}
    )
    sent_bars = SentBars(spark, tmp_path, bars_per_task=3)
    sent_df = sent_bars.record_changes(
        sendable_bars(responses(spark, payload, payload))
    )
    assert collect_sorted_rows(sent_df, "response_id", "reason") == [(0, "new")] * 8
    assert not cut_up


def test_folder_topic_assigns_unique_partition_offset_pairs(spark, tmp_path):
    topic = FolderTopic(spark, tmp_path)
    for _ in range(2):
        topic.send(create_df(spark, [(b"same",)] * 9, "value binary").repartition(3))
    assert (
        len(set(collect_sorted_rows(topic.read(), "partition_id", "message_offset")))
        == 18
    )


def test_folder_topic_counts_new_messages_without_reading_them_back(spark, tmp_path):
    topic = FolderTopic(spark, tmp_path)
    sc = spark.sparkContext
    messages = create_df(spark, [(b"same",), (b"same",), (None,)], "value binary")
    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        assert topic.send(messages, "first") == 3
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(str(tmp_path))) == 1
    assert topic.send(messages.limit(1), "first") == 3
    assert topic.send(messages.limit(0)) == 0
    assert topic.read().count() == 3


def test_run_size_join_avoids_shuffling_bars_when_broadcastable(spark, folders):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    plans = []

    class PlanCapturingTopic:
        def send(self, messages, load):
            plans.append(messages._jdf.queryExecution().executedPlan().toString())
            return 0

    bars = sendable_bars(PlanRun(session, folders["sample"]).read("quote_responses"))
    send_bars(bars, PlanCapturingTopic(), batch_by_run=True)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    send_bars(bars, PlanCapturingTopic(), batch_by_run=True)
    broadcast_plan, shuffle_plan = plans
    assert "Exchange hashpartitioning" not in broadcast_plan
    assert "Broadcast" not in shuffle_plan


def test_batch_size_counts_duplicate_responses_once_and_is_null_without_run_id(
    spark, tmp_path
):
    payload = make_response_body(
        "AAA",
        {
            str(time_after_open(0)): make_series_entry(),
            str(time_after_open(5)): make_series_entry(),
        },
    )
    response_rows = [response(n, payload, run_id=1) for n in (1, 1, 2)]
    response_rows += [
        response(3, payload, run_id=None),
        response(4, payload, fetched_at=None),
    ]
    responses_df = create_df(
        spark, [*response_rows, response(5, None)], schemas.QUOTE_RESPONSE_SCHEMA
    )
    topic = FolderTopic(spark, tmp_path / "topic")
    withheld = Table(spark, tmp_path / "w", WITHHELD_SCHEMA)
    assert produce(responses_df, topic, withheld, batch_by_run=True) == 10
    for no_bars_df in (responses_df.filter("payload IS NULL"), responses_df.limit(0)):
        assert produce(no_bars_df, topic, withheld, batch_by_run=True) == 0
    batch_metadata = topic.read().select("batch_id", "batch_size")
    assert_rows_equal(batch_metadata, [(1, 4)] * 6 + [(None, None)] * 2 + [(4, 0)] * 2)


def test_decode_nulls_only_fields_with_invalid_types(spark):
    # These messages are intentionally malformed.
    expected = {
        b'{"symbol": "A", "open": "x", "high": 2}': ("A", None, 2.0),
        b'{"symbol": "A", "open": "1.5", "high": [1]}': ("A", None, None),
        b'{"symbol": 5, "extra": {"open": 1}}': ("5", None, None),
        b'{"symbol": "", "open": NaN, "high": -Infinity}': ("", NAN, -INF),
        b'{"open": 1e-50, "high": 1e50, "symbol": true}': ("true", 0.0, INF),
        b'{"symbol": "A", "open": 1': (None, None, None),
        b'[{"symbol": "A"}]': (None, None, None),
    }
    decoded = decode(create_df(spark, [(value,) for value in expected], "value binary"))
    assert_rows_equal(decoded.select("symbol", "open", "high"), expected.values())


def test_dead_letters_preserve_raw_payload(spark):
    # These messages are intentionally malformed.
    reasons = {
        None: "empty",
        b"": "empty",
        b"\xff{}": "not_object",
        b'{"Symbol":"A"}': "no_symbol",
    }
    values = [(value,) for value in [*reasons, b'{"symbol": ""}']]
    dead_letters_df = dead_letters(create_df(spark, values, "value binary"))
    assert_rows_equal(
        dead_letters_df,
        [(value, reason, len(value or b"")) for value, reason in reasons.items()],
    )


texts = (
    st.none() | st.text() | st.sampled_from([',"open":"NaN"', "NaN", "\\", "a,", " "])
)
floats = st.none() | st.floats(width=32)


@settings(max_examples=8, deadline=None, database=None)
@given(
    bars=st.lists(
        st.tuples(texts, texts, texts, *[floats] * 4), min_size=25, max_size=40
    )
)
def test_encode_decode_round_trip(spark, bars):
    decoded = decode(
        create_df(spark, bars, schemas.BAR_SCHEMA).select(encode_bar())
    ).collect()
    assert_rows_equal([row[1:] for row in decoded], bars)
    for row in decoded:
        assert len(row.value.decode().splitlines()) == 1
        assert not isinstance(json.loads(row.value)["open"], str)


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
class TestPlansWithFreeIds:
    @pytest.mark.parametrize(
        "plan", [producer.produce_bar_messages, producer.assign_ids]
    )
    def test_every_sendable_bar_gets_unique_uuid(self, spark, folders, data, plan):
        bars = plan(spark, folders[data]).select(*BAR_FIELDS).collect()
        assert_rows_equal(
            [bar[1:] for bar in bars],
            connect_duckdb(folders[data]).sql(SENDABLE_SQL).fetchall(),
        )
        assert len({uuid.UUID(bar.id) for bar in bars}) == len(bars)

    def test_republished_bars_match_stored_bars(self, spark, folders, data):
        stored = (
            connect_duckdb(folders[data])
            .sql(f"SELECT {BAR_LIST} FROM stocks")
            .fetchall()
        )
        assert_rows_equal(
            producer.republish_stocks(spark, folders[data]).drop("value"), stored
        )

    def test_stable_ids_match_symbol_and_date_one_to_one(self, spark, folders, data):
        rows = producer.stable_bar_ids(spark, folders[data]).collect()
        staged = connect_duckdb(folders[data]).sql(
            "SELECT batch_id, symbol, date FROM staged_bars"
        )
        assert_rows_equal([row[:3] for row in rows], staged.fetchall())
        assert all((row.bar_id is None) == (None in row[1:3]) for row in rows)
        id_mappings = {row[1:] for row in rows if row.bar_id}
        assert (
            len(id_mappings)
            == len({row[:2] for row in id_mappings})
            == len({row[2] for row in id_mappings})
        )
