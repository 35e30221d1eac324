"""Tests for frame parsing and record encoding. The malformed messages are synthetic."""

import gzip
import json

from hypothesis import given
from hypothesis import strategies as st

from tests.support import T0, assert_rows_equal, frame_text, frames, record, trade
from tickloom.functions.json_fields import JsonField, with_json_fields
from tickloom.operators.frames import (
    select_accepted_trades,
    profile_json_keys,
    parse_frames,
    rejected_frames,
)
from tickloom.operators.records import (
    decode_dead_letters,
    decode_records,
    encode_trades,
    filter_by_topic,
    route_frames,
)
from tickloom.schemas import (
    RAW_FRAMES_SCHEMA,
    STRING,
    TRADE_RECORDS_SCHEMA,
    TRADES_SCHEMA,
    schema_of,
)
from tickloom.sources.landing import frames_from_records, read_frames

TRADE = trade(0, "AAA", 1, 100, 2)
VALID_FRAME = frame_text(TRADE)


def make_frame_with_members(members: str) -> str:
    return f"{VALID_FRAME[:-1]}, {members}}}"


FRAMES_BY_OUTCOME = {
    "accepted": [
        VALID_FRAME,
        f"\n {VALID_FRAME}\t",
        '{"s":"AAA","E":1,"e":"trade"}',
        '{"\\u0065":"tr\\u0061de","s":"","E":-1}',
        frame_text(TRADE, p=" +1.5e2 ", q=None),
        frame_text(TRADE, s="1000", t="n/a", T=1.5, m="unknown"),
        frame_text(TRADE, s="true"),
        frame_text(TRADE, s='{"a}'),
        make_frame_with_members('"p": "bad", "p": 3'),
        make_frame_with_members('"X": {"p": "bad", "p": [{}]}'),
    ],
    "skipped": [
        "{}",
        frame_text(TRADE, e="Trade"),
        frame_text(TRADE, e=["trade"]),
        make_frame_with_members('"e": null'),
    ]
    + [f'{{"data": {VALID_FRAME}}}'],
    "bad_json": [
        "",
        "pong",
        "null",
        "17",
        f"[{VALID_FRAME}]",
        VALID_FRAME[:-1],
        VALID_FRAME + "x",
        VALID_FRAME * 2,
        f"{VALID_FRAME},{VALID_FRAME}",
    ]
    + [
        VALID_FRAME + ',{"end":""}]',
        VALID_FRAME.replace('"', "'"),
        VALID_FRAME[:-1] + ",}",
        make_frame_with_members('"x": NaN'),
    ]
    + [
        make_frame_with_members('"x": 01'),
        make_frame_with_members('"x": "\\q"'),
        make_frame_with_members('"x": "\t"'),
        make_frame_with_members('"t": "\\q"'),
    ],
    "bad_number": [
        frame_text(TRADE, p=value)
        for value in ("", "1d", "1,5", "NaN", "1e999", True, [1], {})
    ]
    + [make_frame_with_members('"q": 1e999'), frame_text(TRADE, q="?", s=None)],
    "no_symbol": [
        frame_text(TRADE, s=value)
        for value in (None, 5, -1.5e30, True, ["AAA"], {"a": 1})
    ],
    "no_event_time": [frame_text(TRADE, E=value) for value in (None, "17", 17.0, 2**63)]
    + [make_frame_with_members('"E": "x"')],
}


def test_each_frame_gets_first_matching_outcome(table):
    expected = [
        (text, outcome)
        for outcome, texts in FRAMES_BY_OUTCOME.items()
        for text in texts
    ]
    parsed = parse_frames(
        table(frames(text for text, _ in expected), RAW_FRAMES_SCHEMA)
    )
    assert_rows_equal(parsed.select("frame_text", "outcome"), expected)


def test_missing_amounts_are_zero_and_mistyped_optional_fields_are_null(table):
    texts = [
        make_frame_with_members('"M": true'),
        frame_text(TRADE, p=None, q=2, t="1", T=2.0, m=1),
    ]
    expected = [TRADE, (T0, "AAA", None, 0.0, 2.0, None, None)]
    assert_rows_equal(
        select_accepted_trades(parse_frames(table(frames(texts), RAW_FRAMES_SCHEMA))),
        expected,
    )


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(2**64), 2**64)
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text('1~"\\}[,:é true'),
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(st.sampled_from("aA"), inner),
    max_leaves=3,
)
JSON_OBJECT_TEXTS = st.lists(
    st.tuples(st.sampled_from("aAbcx"), JSON_VALUES), max_size=6
).map(
    lambda members: "{"
    + ",".join(f'"{key}":{json.dumps(value)}' for key, value in members)
    + "}"
)
CORRUPTED_JSON_TEXTS = st.builds(
    lambda text, index, replacement: text[:index] + replacement + text[index + 1 :],
    JSON_OBJECT_TEXTS,
    st.integers(0, 40),
    st.sampled_from(["", '"', "}", ",", "\\", " "]),
)


@given(st.lists(JSON_OBJECT_TEXTS | CORRUPTED_JSON_TEXTS, min_size=60, max_size=80))
def test_json_fields_match_strict_parser(table, texts):
    def build_expected_row(text):
        try:
            parsed = json.loads(text)
        except ValueError:
            parsed = None
        if not isinstance(parsed, dict):
            return (text, False, None, None, None, None)
        string, integer, boolean, number = (parsed.get(key) for key in "aAbc")
        return (
            text,
            True,
            string if type(string) is str else None,
            integer if type(integer) is int and -(2**63) <= integer < 2**63 else None,
            boolean if type(boolean) is bool else None,
            float(number) if type(number) in (int, float) else None,
        )

    field_specs = zip(
        ("word", "whole", "flag", "number"),
        "aAbc",
        ("string", "bigint", "boolean", "double"),
    )
    df = table([(text,) for text in texts], schema_of(text=STRING))
    assert_rows_equal(
        with_json_fields(df, "text", [JsonField(*spec) for spec in field_specs]),
        map(build_expected_row, texts),
        0,
    )


LONGS = st.none() | st.integers(-(2**63), 2**63 - 1)
AMOUNTS = st.floats(allow_nan=False, allow_infinity=False)


@given(
    st.lists(
        st.tuples(
            LONGS, st.text(), LONGS, AMOUNTS, AMOUNTS, LONGS, st.none() | st.booleans()
        ),
        min_size=40,
    )
)
def test_trade_encoding_round_trips_exactly(table, trades):
    records = encode_trades(table(trades))
    assert_rows_equal(
        decode_records(records).select(*TRADES_SCHEMA.names), trades, tolerance=0
    )
    for row, original in zip(records.collect(), trades, strict=True):
        assert bytes(row.record_key) == original[1].encode()
        assert list(json.loads(row.record_value).items()) == list(
            zip(TRADES_SCHEMA.names, original)
        )


def test_mistyped_field_does_not_affect_other_fields(table):
    cases = {
        b'{"event_time": 1, "symbol": "A", "price": 2, "quantity": 3, "trade_id": "x", "Price": 9}': (
            2.0,
            None,
        ),
        b'{"event_time": 1, "symbol": "A", "price": 2, "quantity": "3"}': (
            2.0,
            "no_quantity",
        ),
        b'{"event_time": 1, "symbol": "A", "price": "NaN", "quantity": 3}': (
            None,
            "no_price",
        ),
        b'{"event_time": 1, "symbol": "A", "price": 1e999, "quantity": 3}': (
            None,
            "no_price",
        ),
        b'{"event_time": 1, "symbol": 7, "price": 2, "quantity": 3}': (
            2.0,
            "no_symbol",
        ),
        b'{"event_time": 1.0, "symbol": "A", "price": 2, "quantity": 3}': (
            2.0,
            "no_event_time",
        ),
        b'{"event_time": 1, "symbol": "\xff", "price": 2, "quantity": 3}': (
            None,
            "bad_json",
        ),
        None: (None, "bad_json"),
    }
    decoded = decode_records(
        table(
            [record(offset, value) for offset, value in enumerate(cases)],
            TRADE_RECORDS_SCHEMA,
        )
    )
    expected = [
        (offset, price, reason, reason is None)
        for offset, (price, reason) in enumerate(cases.values())
    ]
    assert_rows_equal(
        decoded.select("record_offset", "price", "reason", "is_valid"), expected
    )


def test_routing_publishes_only_trades_and_dead_letters(table):
    parsed = parse_frames(
        table(
            frames([VALID_FRAME, "{}", 'cut "off\n' + "x" * 50_000]), RAW_FRAMES_SCHEMA
        )
    )
    routed = route_frames(parsed)
    assert routed.count() == 2
    assert_rows_equal(
        decode_records(filter_by_topic(routed)).select(*TRADES_SCHEMA.names), [TRADE]
    )
    assert_rows_equal(decode_dead_letters(routed), rejected_frames(parsed))


def test_key_profile_counts_last_occurrence_of_duplicate_key(table):
    texts = [
        '{"e":"a","x":1,"x":"1","E":{"e":1,"e":2}}',
        '{"e":5,"":null}',
        "{}",
        '{"e":"a"} trailing',
    ]
    expected = [
        ("a", "e", "string", 1),
        ("a", "x", "string", 1),
        ("a", "E", "object", 1),
        ("(none)", "e", "number", 1),
        ("(none)", "", "null", 1),
    ]
    assert_rows_equal(
        profile_json_keys(table(frames(texts), RAW_FRAMES_SCHEMA)).drop(
            "first_ms", "last_ms"
        ),
        expected,
    )


def test_reads_frames_from_gzipped_jsonl_and_topic_records(spark, table, tmp_path):
    (tmp_path / "frames.jsonl.gz").write_bytes(
        gzip.compress(f"{VALID_FRAME}\npong\n".encode())
    )
    assert_rows_equal(
        select_accepted_trades(parse_frames(read_frames(spark, str(tmp_path), "text"))),
        [TRADE],
    )

    invalid_utf8 = VALID_FRAME.encode().replace(b"AAA", b"\xff")
    records = table(
        [record(0, VALID_FRAME.encode()), record(1, invalid_utf8), record(2, None)],
        TRADE_RECORDS_SCHEMA,
    )
    outcomes = parse_frames(frames_from_records(records)).select("frame_id", "outcome")
    assert_rows_equal(outcomes, [(0, "accepted"), (1, "bad_json"), (2, "bad_json")])
