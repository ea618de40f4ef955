"""Generate a small synthetic dataset in which nearly every row is an edge case.

Values are sampled from short lists to produce many combinations of ties, duplicates and nulls.
All malformed text in this module is intentional.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests import helpers
from tests.helpers import INF, NAN, make_response_body, make_series_entry
from tickgate.schemas import PRICES
from tickgate.sources.datasets import DATASET_SCHEMAS

ALLOWED_SYMBOLS = [
    "AAA",
    "BBB",
    "CCC",
    "FLAT",
    "PENNY",
    "Ünï",
    "😀😀😀😀😀😀",
    'q"\\\n,',
]
INVALID_SYMBOLS = ["aaa", " AAA", "AAA ", "ＡＡＡ", "", "LISTED", "MUCH-TOO-LONG"]
MALFORMED_DATES = [
    "",
    "pending",
    "2025-02-30 10:00:00",
    "2025-01-06 24:00:00",
    "2025-01-06 10:00:60",
    "2025-1-6 10:00:00",
    " 2025-01-06 10:00:00",
    "2025-01-06 10:00:00\n",
    "2025-01-06T10:00:00",
    "0000-01-01 00:00:00",
]
# Valid timestamps at the min and max dates, in the Gregorian cutover gap, and around the Unix epoch.
EXTREME_DATES = [
    "0001-01-01 00:00:00",
    "1582-10-10 10:00:00",
    "1582-10-10 10:15:00",
    "1969-12-31 23:55:00",
    "1970-01-01 00:00:00",
    "9999-12-31 23:59:59",
]
BEFORE_1970 = datetime(1969, 12, 31, 23, 59, 59, 999_500)
# Sessions that span a year boundary, a week boundary, and the hour skipped by a daylight saving
# transition.
SESSION_STARTS = [
    datetime(2024, 12, 31, 22),
    datetime(2025, 1, 8, 22),
    datetime(2025, 3, 9, 1),
]
BARS_PER_SESSION = 45


def write_tables(data_dir, tables):
    """Write every input table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in DATASET_SCHEMAS.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        table = pa.Table.from_pylist(tables.get(name, []), arrow_schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed=0):
    """Return generated rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    bars = _generate_bars(rng)
    tables = {
        "allowed_symbols": [
            {"symbol": s} for s in [*ALLOWED_SYMBOLS, "AAA", " BBB", "NEVER"]
        ],
        "listings": _generate_listings(rng),
        "stocks": _generate_stocks(rng, bars),
        "staged_bars": _generate_staged_rows(rng, bars),
        "topic_messages": _generate_messages(rng, bars),
        "micro_batches": [
            {
                "batch_id": n,
                "triggered_at": SESSION_STARTS[1] + timedelta(hours=5 * n, seconds=0.5),
            }
            for n in range(1, 15)
        ],
        "quote_responses": _generate_responses(rng),
        **_generate_catalog_tables(rng),
    }
    for name, rows in _make_extreme_date_rows(tables["check_outcomes"][0]).items():
        tables[name] += rows
    return tables


def _make_extreme_date_rows(base_outcome):
    bars = [
        helpers.make_bar(id=date, date=date, price=5.0 + n)
        for n, date in enumerate(EXTREME_DATES)
    ]
    overrides = {
        "table_fqn": "desk",
        "suite_name": "known",
        "check_name": "a",
        "passed": False,
    }
    return {
        "stocks": [bar | {"loaded_at": BEFORE_1970} for bar in bars],
        "topic_messages": [
            helpers.message(n, bar, -(2**60), partition_id=9, message_offset=2**61 + n)
            for n, bar in enumerate(bars)
        ],
        "micro_batches": [{"batch_id": -(2**60), "triggered_at": BEFORE_1970}],
        "check_outcomes": [
            base_outcome | overrides | {"outcome_id": -n, "checked_at": timestamp}
            for n, timestamp in enumerate([BEFORE_1970, datetime(1582, 10, 10)], 1)
        ],
    }


def _generate_bars(rng):
    timestamps = [
        s + timedelta(minutes=5 * n)
        for s in SESSION_STARTS
        for n in range(BARS_PER_SESSION)
    ]
    market_returns = [rng.gauss(0, 0.004) for _ in timestamps]
    bars = []
    for symbol in ALLOWED_SYMBOLS + INVALID_SYMBOLS:
        price = 0.003 if symbol == "PENNY" else rng.uniform(5, 500)
        sample_rate = rng.choice([1, 0.9, 0.9, 0.1])
        beta = rng.choice([0, 1, 1])
        for timestamp, market_return in zip(timestamps, market_returns):
            open_price, is_flat = price, symbol == "FLAT" or (
                symbol == "BBB" and timestamp.hour in (23, 0)
            )
            if not is_flat:
                price *= (
                    1
                    + beta * market_return
                    + rng.gauss(0, rng.choice([0.003] * 30 + [0.06]))
                )
            margin = 0 if is_flat else rng.uniform(0, 0.002)
            high, low = max(open_price, price) * (1 + margin), min(
                open_price, price
            ) * (1 - margin)
            prices = dict(
                zip(PRICES, (round(p, 5) for p in (open_price, high, low, price)))
            )
            for offset_seconds in (
                [0, 7] if symbol == "CCC" else [rng.choice([0] * 40 + [150])]
            ):
                if rng.random() < sample_rate or is_flat:
                    date = str(timestamp + timedelta(seconds=offset_seconds))
                    bars.append(
                        {"id": f"id-{len(bars)}", "symbol": symbol, "date": date}
                        | prices
                    )
    return bars


def _random_non_blocking_fault(rng):
    """Occasionally return a faulty field override that still passes the standard checks."""
    faults = [
        {"id": rng.choice([None, "", "shared", "x" * 37])},
        {"date": rng.choice(MALFORMED_DATES)},
        {rng.choice(["high", "low"]): None},
        {"close": rng.choice([1.005, 2.675, 100.0])},
    ]
    return rng.choice(faults) if rng.random() < 0.12 else {}


def _random_blocking_fault(rng):
    faults = [
        {rng.choice(["date", "open", "close"]): None},
        {"low": rng.choice([NAN, 1e6])},
    ]
    faults += [{rng.choice(PRICES): rng.choice([0.0, -0.0, -1.0, -INF])}]
    return rng.choice(
        [*faults, {"symbol": rng.choice(INVALID_SYMBOLS)}, {"symbol": "LISTED"}]
    )


def _generate_batch(rng, bars, size):
    """Sample a batch of bars that passes validation about half of the time."""
    symbols = rng.sample(ALLOWED_SYMBOLS, 3)
    sampled_bars = rng.choices(
        [bar for bar in bars if bar["symbol"] in symbols], k=size
    )
    batch = [bar | _random_non_blocking_fault(rng) for bar in sampled_bars]
    batch[0] |= rng.choice(
        [{"symbol": None}, {}, {"symbol": "Ünï", "open": NAN, "high": INF}]
    )
    for _ in range(rng.choice([0, 0, 0, 0, 1, 2])):
        rng.choice(batch).update(_random_blocking_fault(rng))
    return batch


def _generate_stocks(rng, bars):
    rows = []
    for bar in bars:
        for _ in range(rng.choice([1] * 8 + [2, 9])):
            delay = timedelta(
                seconds=rng.choice([0, 0.000001, 20, 40, 60, 90_000, 500_000])
            )
            rows.append(
                bar
                | _random_non_blocking_fault(rng)
                | {"loaded_at": datetime(2025, 3, 9, 2) + delay}
            )
            if bar["symbol"] in ("Ünï", "") and rng.random() < 0.1:
                rows[-1][rng.choice(PRICES)] = rng.choice(
                    [NAN, INF, -INF, 0.0, -0.0, -3.0]
                )
    return rows + rng.sample(rows, 50)


def _generate_staged_rows(rng, bars):
    rows = [
        bar | {"batch_id": n}
        for n in range(-2, 50)
        for bar in _generate_batch(rng, bars, 8)
    ]
    return rows + rng.sample(rows, 10) + [{"batch_id": 99}]


def _generate_messages(rng, bars):
    malformed_values = [
        None,
        b"",
        b" ",
        b"null",
        b"7",
        b"{}",
        b'[{"symbol": "AAA"}]',
        b"\xff\xfe\x00",
    ]
    malformed_values += [
        b'{"symbol": "AAA", "open": 1',
        b'{"Symbol": "AAA"}',
        b'{"": [], "a\\"b": {}}',
    ]
    type_mismatches = [
        {"id": 12},
        {"id": True},
        {"high": "9.5"},
        {"low": [1]},
        {"NaN": "NaN", "x": -INF},
    ]
    messages, offsets = [], [9_990, 5_000_000_000, 0]
    for batch_id in range(12):
        batch = _generate_batch(rng, bars, 90) if batch_id != 7 else []
        values = [
            json.dumps(b | rng.choice(type_mismatches + [{}] * 60)).encode()
            for b in batch
        ]
        for value in values + rng.sample(malformed_values, 5):
            partition = rng.randrange(3)
            offsets[partition] += rng.choice([1] * 9 + [3, 25_000])
            send_delay = timedelta(
                minutes=90 * rng.randrange(150), microseconds=rng.choice([0, 0, 1])
            )
            messages.append(
                {
                    "partition_id": partition,
                    "message_offset": offsets[partition],
                    "batch_id": batch_id,
                    "sent_at": SESSION_STARTS[2] + send_delay,
                    "value": value,
                }
            )
    return messages


def _generate_responses(rng):
    raw_prices = [
        " 10.5 ",
        "+10.5",
        "1.05e1",
        10.5,
        10,
        "NaN",
        "10,5",
        "",
        "-",
        "10.5f",
        None,
        True,
    ]
    dates = [
        str(SESSION_STARTS[0] + timedelta(minutes=5 * n)) for n in range(8)
    ] + MALFORMED_DATES[:2]
    malformed = [
        None,
        "",
        "[]",
        "{}",
        "<html>Bad gateway</html>",
        '{"Note": "Slow down"}',
    ]
    malformed += [
        make_response_body("AAA", {}),
        make_response_body("AAA", []),
        make_response_body(None, {dates[0]: make_series_entry()}),
    ]
    malformed += [
        make_response_body("AAA", {dates[0]: make_series_entry()})[:-3],
        '{"Meta Data": {"only": "AAA"}}',
    ]
    malformed += [
        make_response_body(
            "AAA",
            {dates[0]: None, dates[1]: 5, dates[2]: make_series_entry(), dates[3]: {}},
        )
    ]
    malformed += [
        make_response_body(
            "AAA", {"one": make_series_entry("1"), "two": make_series_entry("2")}
        ).replace("two", "one")
    ]
    malformed += [
        make_response_body("AAA", {dates[0]: make_series_entry()}) + suffix
        for suffix in (" and more", "}", "{}", "\n")
    ]
    malformed += [
        '{"Meta Data": 5}',
        '{"Meta Data": [], "ignored": {}}',
        '"text"',
        "null",
    ]
    well_formed = [
        make_response_body(
            rng.choice(ALLOWED_SYMBOLS[:3] + ALLOWED_SYMBOLS[5:] + ["aaa"]),
            {
                date: make_series_entry(
                    "10.5", close=rng.choice(raw_prices + ["10.5", "10.75"] * 9)
                )
                for date in rng.sample(dates, 6)
            },
        )
        for _ in range(45)
    ]
    payloads = rng.sample(malformed + well_formed, len(malformed + well_formed))
    return [
        {
            "response_id": n,
            "run_id": n // 3,
            "fetched_at": SESSION_STARTS[2] + timedelta(seconds=25 * rng.randrange(20)),
            "requested_symbol": rng.choice(ALLOWED_SYMBOLS),
            "http_status": (
                rng.choice([200] * 12 + [304, 400, None])
                if payload in well_formed
                else 200
            ),
            "payload": payload,
        }
        for n, payload in enumerate(payloads)
    ]


def _generate_listings(rng):
    return [
        {
            "symbol": symbol,
            "company": rng.choice([None, f"{symbol} Société"]),
            "venue": rng.choice([None, "Unknown", "North", "South"]),
            "sector": rng.choice([None, "Unknown", "ALL", "Energy"]),
            "industry_id": rng.choice([1, 1, 1, 1, 2, None]),
        }
        for symbol in ALLOWED_SYMBOLS + INVALID_SYMBOLS[2:6] + ["UNTRADED"]
    ]


def _generate_catalog_tables(rng):
    tables, checks = ["desk.stocks", "desk", "Desk.stocks"], [
        "no_5min_GAPS",
        "écart_limité",
        "a",
    ]
    checks += ["stocks.a", "row-count__ok", "it's_100%s", ""]
    outcomes = [
        {
            "outcome_id": n,
            "table_fqn": rng.choice(tables * 4 + [None]),
            "suite_name": rng.choice(
                ["known", "Known", "new_2nd_SUITE", ""] * 3 + [None]
            ),
            "check_name": rng.choice(checks * 2 + [None]),
            "passed": rng.choice([True, True, False, None]),
            "message": rng.choice([None, "OK", "broke"]),
            "checked_at": datetime(2025, 3, 9, 2)
            + timedelta(seconds=19.9999 * rng.randrange(12)),
        }
        for n in range(250)
    ]
    cases = [
        {
            "case_fqn": f"{table}.{check}",
            "table_fqn": table,
            "check_name": check,
            "entity_link": "edited",
            "test_definition": "edited",
            "parameter_values": rng.choice([None, [], [{"name": "x", "value": None}]]),
        }
        for table in tables[:2]
        for check in checks[:3]
    ]
    cases.append(cases[2] | {"case_fqn": "renamed.case"})
    day_boundaries_ms = [day * 86_400_000 for day in (-1, 0, 1, 6, 7, 20_150)]
    results = [
        {
            "case_fqn": rng.choice(
                [case["case_fqn"] for case in cases[1:]] + ["deleted.case"]
            ),
            "timestamp_ms": rng.choice(day_boundaries_ms) + rng.randrange(-2, 6),
            "status": rng.choice(["Success"] * 4 + ["Failed", "success"]),
            "message": rng.choice([None, "OK"]),
        }
        for _ in range(300)
    ]
    return {
        "check_outcomes": outcomes + rng.sample(outcomes, 20),
        "catalog_suites": [{"suite_name": "known", "table_fqn": "elsewhere"}],
        "catalog_cases": cases,
        "catalog_results": results,
        "catalog_responses": _generate_catalog_replies(
            [f"{table}.{check}" for table in tables for check in checks]
        ),
    }


def _generate_catalog_replies(case_fqns):
    rng = random.Random(1)
    returned_fqns = ["Kept/as 100%", 'é "quoted"', ""]
    payloads = [
        json.dumps({"id": 1, "fullyQualifiedName": fqn}) for fqn in returned_fqns
    ] * 6
    payloads += [
        None,
        "<html>",
        "[{}]",
        "{}",
        '{"fullyQualifiedName": 7}',
        '{"fullyQualifiedName',
    ]
    payloads += [
        '{"owner": {"fullyQualifiedName": "nested"}}',
        '{"fullyQualifiedName": ""}, "x": 1',
    ]
    responses = [
        ("create_suite", "known", 500, None),
        ("create_suite", "known", 409, "{}"),
        ("get_suite", "known", 200, "{}"),
        ("create_suite", "", 201, " {}\n"),
        ("create_suite", "Known", 409, "{}"),
        *[
            ("post_result", fqn, status, "{}")
            for fqn, status in zip(returned_fqns, [200, 409, None])
        ],
    ]
    for request_kind in ("create_case", "get_case", "create_case"):
        statuses = [200, 201, 399, 409] * 2 + [400, None]
        responses += [
            (request_kind, case_fqn, rng.choice(statuses), rng.choice(payloads))
            for case_fqn in case_fqns[1:]
        ]
    columns = ("response_id", "request_kind", "entity_name", "http_status", "payload")
    return [
        dict(zip(columns, (response_id, *response)))
        for response_id, response in enumerate(responses)
    ]
