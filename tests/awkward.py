"""A small synthetic market dataset of edge cases: ties, boundaries, gaps and invalid values."""

import math
import random
from datetime import datetime

from tests.build import MIDNIGHT, at, make_file_lines, payload, make_record, make_tick

# The rocket emoji sorts last by code point, but before the fullwidth Z in UTF-16 order.
TIED_SYMBOLS = ("Ｚ", "🚀")
EDGE_CASE_SYMBOLS = (None, "", " HOT", "hot", "null", 'Q"\\%s')
EPOCH_OFFSET_MINUTES = (datetime(1970, 1, 1) - MIDNIGHT).total_seconds() / 60
MICROSECOND_IN_MINUTES = 1 / 60e6

# Synthetic payloads that a faulty producer might send.
MALFORMED_PAYLOADS = [
    "",
    " \t",
    "null",
    "[1]",
    "{'symbol': 'A'}",
    '{"symbol": "A", "priceData": {"close": 1',
    '{"symbol": "A"}',
    '{"symbol": 7, "timestamp": 20250309, "priceData": null}',
    '{"symbol": "A", "priceData": [1]}',
    '{"symbol": "A", "priceData": {"close": "1d", "open": 1, "volume": 1}}',
    '{"symbol": "A", "priceData": {"close": "", "open": 1, "volume": 1}}',
    '{"Symbol": "A", "priceData": {"close": "2e-5", "open": 1, "volume": 12500000, "n": false}}'
    " end",
    '{"symbol": "A", "priceData": {"close": "NaN", "open": 1, "volume": "-Infinity"}}',
]


def _generate_market(
    rng: random.Random, start_minute: int, end_minute: int
) -> list[dict]:
    """Generate tick kwargs for tied, chain-correlated, hot, illiquid and pegged symbols."""
    prices = dict.fromkeys(("TWIN", "LEAD", "MID", "TAIL", "HOT", "THIN"), 100.0)
    rows = []
    for minute in range(start_minute, end_minute, 2):
        lead, tail = rng.gauss(0, 0.4), rng.gauss(0, 0.4)
        deltas = {"LEAD": lead, "MID": lead + tail, "TAIL": 0.3 * lead + tail}
        for name, price in prices.items():
            prices[name] = close = round(price + deltas.get(name, rng.gauss(0, 0.6)), 2)
            ohlcv = dict(
                open=price, close=close, volume=float(rng.choice([-900, -7, 0, 5, 40]))
            )
            if name == "THIN" and rng.random() < 0.9 or 40 <= minute < 64:
                continue
            for symbol in TIED_SYMBOLS if name == "TWIN" else [name]:
                rows.append(dict(symbol=symbol, minute=minute, **ohlcv))
        rows.append(dict(symbol="PEG", minute=minute, close=0.1, volume=0.0))
        for _ in range(3):
            close = round(
                prices["HOT"] * rng.choice([1] * 30 + [0.1, 1.2, 10]) + rng.random(), 2
            )
            event_minute = minute + rng.choice([0, 0.5, 1 - MICROSECOND_IN_MINUTES])
            rows.append(dict(symbol="HOT", minute=event_minute, close=close))
    return [row for row in rows if not 70 <= row["minute"] < 90]


def _add_dirty_ticks(
    rng: random.Random, clean_ticks: list[dict]
) -> list[tuple[dict, float]]:
    """Return (tick, arrival time) pairs, adding duplicates, revisions and invalid ticks."""
    delays = [0] * 12 + [
        0.5,
        4,
        10,
        10 + MICROSECOND_IN_MINUTES,
        75,
        -10,
        -10 - MICROSECOND_IN_MINUTES,
    ]
    overrides = [
        {},
        {"volume": 3.0},
        {"close": 0.0},
        {"open": -1.0},
        {"close": None},
        {"high": None},
        {"low": 1e6, "high": 1e-6},
        {"minute": None},
        {"minute": EPOCH_OFFSET_MINUTES},
        {"minute": EPOCH_OFFSET_MINUTES - 7},
        *[{"symbol": symbol, "open": 50.0} for symbol in EDGE_CASE_SYMBOLS],
    ]
    rows = [(row, row["minute"] + rng.choice(delays)) for row in clean_ticks]
    duplicates = rng.sample(rows, len(rows) // 7)
    return rows + [
        (row | rng.choice(overrides), arrival) for row, arrival in duplicates
    ]


def _generate_history_rows(rng: random.Random, ticks: list[dict]) -> list[dict]:
    rows = [
        make_tick(received=arrival, **row)
        for row, arrival in _add_dirty_ticks(rng, ticks)
    ]
    rows += rng.sample(rows, 30) + [rows[5]] * 60
    for minute, value in enumerate([math.nan, math.inf, -math.inf]):
        for field in ("open", "high", "low", "close", "volume"):
            rows.append(make_tick(f"BAD-{field}", 20 * minute, **{field: value}))
    rows += [
        make_tick("NOBAR", 3) | {"price_data": None},
        make_tick("ONLY-NAN", 600, math.nan, received=0),
        make_tick("LONE", 700, volume=-5.0, received=0),
        *[
            make_tick("DAILY", day * 1440, 5.0 + day % 3, received=0)
            for day in range(-14, 0)
        ],
    ]
    rng.shuffle(rows)
    return rows


def _generate_topic_records(rng: random.Random, ticks: list[dict]) -> list[dict]:
    messages = [
        (payload(**row), arrival) for row, arrival in _add_dirty_ticks(rng, ticks)
    ]
    messages += [
        (value, rng.randrange(0, 150))
        for value in [None, b"\xff\xfe", *MALFORMED_PAYLOADS] * 2
    ]
    # Offsets only roughly follow arrival order, and jump across the ranges used for gap detection.
    messages.sort(key=lambda message: message[1] + rng.choice([0] * 9 + [6]))
    offsets = dict.fromkeys(
        [("ticks.live", 0), ("ticks.live", 1), ("ticks.test", 0)], 131_060
    )
    rows = []
    for value, arrival in messages:
        topic, partition = topic_partition = rng.choices(list(offsets), [6, 3, 1])[0]
        offsets[topic_partition] += rng.choice([1] * 60 + [2, 400_000])
        key = rng.choice([None, b"", b"a", b"A"])
        rows.append(
            make_record(value, arrival, partition, offsets[topic_partition], topic, key)
        )
    rows.append(make_record(payload("A", 5), 5, partition=2, offset=9))
    rng.shuffle(rows)
    return rows


def _commits(rng: random.Random, records: list[dict]) -> list[dict]:
    rows = [
        dict(
            group_name=rng.choice(["desk", "Desk"]),
            topic=row["topic"],
            partition_id=rng.choice([row["partition_id"]] * 9 + [7]),
            next_offset=rng.choice(
                [row["record_offset"] + rng.randrange(-20, 5)] * 5 + [1]
            ),
            committed_at=rng.choice([row["arrived_at"]] * 5 + [at(-200), at(30)]),
        )
        for row in rng.sample(records, 150)
    ]
    return rows + rows[:10]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all tables. History, replay and topic data overlap around midnight."""
    rng = random.Random(seed)
    ticks = _generate_market(rng, -150, 150)

    def get_ticks_between(start_minute: int, end_minute: int) -> list[dict]:
        return [row for row in ticks if start_minute <= row["minute"] < end_minute]

    payloads = [
        payload(**row) for row, _ in _add_dirty_ticks(rng, get_ticks_between(-40, 20))
    ]
    records = _generate_topic_records(rng, get_ticks_between(0, 150))
    runs = [
        ("desk", -300, 20),
        ("desk", 30, 30.2),
        ("desk", 33.5, 98),
        ("Desk", 100, None),
        ("new", 10, 45),
    ]
    return {
        "tick_history": _generate_history_rows(
            rng, get_ticks_between(-150, -30) + get_ticks_between(-10, 110)
        ),
        "topic_records": records,
        "replay_lines": [
            *make_file_lines("day 1+2%-r1.jsonl", *payloads[:200], *MALFORMED_PAYLOADS),
            *make_file_lines("day 1+2%-r2.jsonl", *payloads[150:]),
            *make_file_lines("blank.jsonl", "", " "),
        ],
        "offset_commits": _commits(rng, records),
        "app_runs": [
            dict(
                run_id=n,
                topic=topic,
                group_name=group,
                started_at=at(start),
                stopped_at=at(stop),
            )
            for n, (topic, (group, start, stop)) in enumerate(
                [
                    (topic, run)
                    for topic in ("ticks.live", "ticks.test", "none")
                    for run in runs
                ]
            )
        ],
    }
