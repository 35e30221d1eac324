"""Small synthetic tables covering edge cases: ties, boundary values, nulls and malformed text."""

import random
from datetime import UTC, datetime

from tests.support import T0, frame_text, record
from tickloom.schemas import INTEGER_FIELDS, KEY_SUFFIX, METRIC_FIELDS, TRADE_TOPIC

# The first symbol is a skewed key with about half of all rows. Some others differ from it only in case or whitespace.
EDGE_CASE_SYMBOLS = (
    "ADENQ",
    "BDENQ",
    "AB",
    "CA",
    "DENQD",
    "XY",
    "adenq",
    "ADENQ ",
    "É",
    "É",
    "Z_volume_agg",
)
MARKETS = (
    ("ADENQ", "A", "DENQ", 0.25),
    ("BDENQ", "B", "DENQ", 0.5),
    ("AB", "A", "B", 0.01),
    ("CA", "C", "A", 1.0),
    ("DENQD", "DENQ", "D", 0.125),
    ("XY", "X", "Y", 0.5),
    ("NEVER", "N", "DENQ", 0.5),
)
# Offsets within a minute that fall on or next to window slide, minute and watermark boundaries.
BOUNDARY_OFFSETS_MS = (
    0,
    1,
    2_999,
    3_000,
    4_999,
    5_000,
    5_001,
    10_001,
    30_000,
    57_000,
    59_999,
)
START_MS = T0 - 40 * 60_000


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def maybe_null(value, null_probability=0.1):
        return None if rng.random() < null_probability else value

    def random_symbol():
        return rng.choices(
            EDGE_CASE_SYMBOLS, weights=(20, 8, 6, 1, 1, 1, 1, 0.2, 0.2, 0.2, 0.2)
        )[0]

    def random_time_ms(minutes=80):
        return (
            START_MS + rng.randrange(minutes) * 60_000 + rng.choice(BOUNDARY_OFFSETS_MS)
        )

    def add_duplicates(rows):
        rows = rows + rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        return rows

    def random_trade():
        time_ms = random_time_ms()
        base_price = 100 + 3 * ((time_ms // 60_000) * 7 % 5)
        price = rng.choices(
            (base_price + rng.randrange(4) / 4, 0.0, 900.0), weights=(200, 4, 1)
        )[0]
        quantity = rng.choice(
            (0.0, 0.5, 1.0, 1.0, 2.0, 2.0, 64.0 if rng.random() < 0.1 else 1.0)
        )
        trade_id = maybe_null(rng.randrange(900))
        side = maybe_null(rng.random() < 0.5)
        return (
            maybe_null(time_ms, 0.03),
            random_symbol(),
            trade_id,
            price,
            quantity,
            maybe_null(time_ms - rng.randrange(-2, 9)),
            side,
        )

    trades = add_duplicates([random_trade() for _ in range(1_200)])
    recent_trades = add_duplicates(
        [random_trade() for _ in range(250)] + rng.sample(trades, 100)
    )

    payloads = [
        *recent_trades,
        None,
        b"",
        b"\xff\xfe{}",
        b"[]",
        b'{"event_time": 17',
        b'{"event_time": 1, "price": "2"}',
    ]
    records = []
    for offset, payload in enumerate(payloads):
        sent_ms = (
            payload[0]
            if isinstance(payload, tuple) and payload[0]
            else random_time_ms()
        )
        topic = rng.choices((TRADE_TOPIC, TRADE_TOPIC + "-old"), weights=(20, 1))[0]
        appended_ms = (
            sent_ms - T0 + rng.choice((0, 0, 0, 1, 3_000, 8_000, 63_000, 900_000))
        )
        records.append(
            record(
                offset,
                payload,
                topic,
                rng.randrange(2 if appended_ms < 900_000 else 4),
                appended_ms,
            )
        )

    field_overrides = (
        {},
        {},
        {},
        {},
        {},
        {},
        {"p": None},
        {"q": "1d"},
        {"e": "Trade"},
        {"s": 5},
        {"t": "n/a"},
        {"q": 3},
    )
    texts = [
        frame_text(row, **rng.choice(field_overrides))
        for row in rng.sample(recent_trades, 300) + rng.sample(trades, 30)
    ]
    texts += [
        "",
        "pong",
        "[1]",
        "{}",
        '{"e":"trade","E":1',
        '{"data":{"e":"trade"},"list":[1]}',
    ]
    raw_frames = [
        (frame_id, rng.randrange(3), rng.randrange(40), random_time_ms(), text)
        for frame_id, text in enumerate(texts)
    ]

    def random_metric_value(field):
        if rng.random() < 0.03:
            return rng.choice(
                ("", "12.0", "1,5", " 7 ", "NaN", "2026-02-30 00:00:00.000")
            )
        if field == "candle_end_time":
            return f"{datetime.fromtimestamp(random_time_ms(6) // 60_000 * 60, UTC):%Y-%m-%d %H:%M:%S}.000"
        if field in INTEGER_FIELDS:
            return str(
                rng.choice((0, random_time_ms()))
                if field == "event_time"
                else rng.randrange(5_000)
            )
        return rng.choice(
            ("0.0", "0.125", "5.0E-4", "1234567.891", "-0.001", "99.995", "17")
        )

    writes = []
    for write_id in range(900):
        field = rng.choice((*METRIC_FIELDS, "Volume"))
        key = rng.choices((random_symbol() + KEY_SUFFIX, "status"), weights=(40, 1))[0]
        writes.append(
            (
                write_id,
                random_time_ms(30),
                key,
                field,
                maybe_null(random_metric_value(field)),
            )
        )

    polls = []
    for poll_id in range(900):
        time_ms = random_time_ms(25)
        seen_ms = rng.choice(
            (
                0,
                None,
                -1,
                time_ms - 200,
                time_ms - 1_000,
                *[time_ms // 240_000 * 240_000] * 8,
            )
        )
        polls.append((poll_id, rng.randrange(5), random_symbol(), time_ms, seen_ms))

    probes = []
    for probe_id in range(24):
        start_ms = random_time_ms(2)
        end_ms = start_ms + rng.choice((0, 1, 101))
        server_ms = start_ms + rng.choice((-700, 0, 50))
        probes.append(
            (
                probe_id,
                rng.randrange(1, 8),
                start_ms,
                maybe_null(end_ms, 0.2),
                maybe_null(server_ms, 0.2),
            )
        )

    # Run 0 has no store dump, and run 3 has no trades.
    run_trades = [(rng.randrange(3), *row) for row in trades]
    run_stores = {
        (1 + write_id % 3, key, field): value
        for write_id, _, key, field, value in writes
        if value
    }

    return {
        "run_trades": run_trades,
        "run_stores": [(*store_key, value) for store_key, value in run_stores.items()],
        "trades": trades,
        "trade_records": records,
        "raw_frames": raw_frames,
        "metric_writes": add_duplicates(writes),
        "polls": add_duplicates(polls),
        "clock_probes": probes,
        "markets": list(MARKETS),
    }
