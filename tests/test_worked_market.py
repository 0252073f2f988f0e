"""Check query results on a five-tick dataset against hand-computed values."""

import pytest

from tests.build import (
    at,
    payload,
    make_record,
    make_tick_record,
    make_tick,
    write_tables,
)
from tests.compare import assert_same_rows, sorted_rows

HISTORY = [
    make_tick("A", 1, 12.0, open=10.0, volume=-3.0),
    make_tick("A", 1, 12.0, open=10.0, volume=-3.0, received=2),
    make_tick("B", 2, 23.0, open=20.0, volume=4.0, received=7),
    make_tick("A", 11, 9.0, open=10.0, volume=0.0),
    make_tick("B", 12, 19.0, open=20.0, volume=0.0),
]
TOPIC = [
    make_record(payload("A", 1, 12.0, open=10.0), 1, offset=10),
    make_record(payload("B", 6, 23.0, open=20.0), 16, offset=12),
    make_record(payload("TOO LATE", 6, 99.0, open=1.0, note="unknown"), 17, offset=15),
    make_record(None, 18, offset=16),
    make_tick_record("C", 11, 1.0, open=2.0) | {"partition_id": 1},
]
EXPECTED_SWEEP_ROWS = [(10, 5, at(start), "A", 4.0, 2) for start in (-5, 0)]
EXPECTED_SWEEP_ROWS += [(10, 5, at(start), "B", -1.0, 1) for start in (5, 10)]
EXPECTED_SWEEP_ROWS += [(60, 5, at(start), "A", 4.0, 2) for start in (-55, -50)]
EXPECTED_SWEEP_ROWS += [(60, 5, at(start), "A", 3.0, 3) for start in range(-45, 1, 5)]
EXPECTED_SWEEP_ROWS += [(60, 5, at(start), "B", -1.0, 1) for start in (5, 10)]
EXPECTED_SWEEP_ROWS += [
    (240, 15, at(start), "A", 3.0, 3) for start in range(-225, 1, 15)
]
EXPECTED_SWEEP_ROWS += [
    (1440, 60, at(start), "A", 3.0, 3) for start in range(-1380, 1, 60)
]

EXPECTED = {
    "history_symbol_profit": [
        (at(start), *row)
        for window_starts, symbol_rows in [
            ((-5, 0), [("A", 20.0, 24.0, 4.0), ("B", 20.0, 23.0, 3.0)]),
            ((5, 10), [("A", 10.0, 9.0, -1.0), ("B", 20.0, 19.0, -1.0)]),
        ]
        for start in window_starts
        for row in symbol_rows
    ],
    "turnover_and_weighted_price": [
        (at(start), *row)
        for window_starts, symbol_rows in [
            (
                (-5, 0),
                [("A", 6.0, 72.0, 12.0, 72 / 164), ("B", 4.0, 92.0, 23.0, 92 / 164)],
            ),
            ((5, 10), [("A", 0.0, 0.0, None, None), ("B", 0.0, 0.0, None, None)]),
        ]
        for start in window_starts
        for row in symbol_rows
    ],
    "window_size_sweep": EXPECTED_SWEEP_ROWS,
    "market_window_summary": [
        (at(0), 3, 2, 2, 0, "A", 4.0, "A", 6.0, 0.6),
        (at(10), 2, 2, 0, 2, "B", -1.0, "B", 0.0, None),
    ],
    "daily_leader_tally": [
        (at(-5).date(), "A", 1, 0, 0),
        (at(0).date(), "A", 1, 1, 1),
        (at(0).date(), "B", 2, 1, 1),
    ],
    "leader_next_window_gain": [
        (at(-5), "A", 4.0, -0.1, -0.075),
        (at(0), "A", 4.0, -0.1, -0.075),
        (at(5), "B", -1.0, None, None),
        (at(10), "B", -1.0, None, None),
    ],
    "arrival_vs_event_winners": [
        (at(-5), "A", 4.0, "A", 4.0, True),
        (at(0), "A", 4.0, "A", 4.0, True),
        (at(5), "B", 2.0, "B", -1.0, True),
        (at(10), "B", -1.0, "B", -1.0, True),
    ],
    "repeat_effect_on_top_volume": [
        (at(0), 3, 2, 10.0, 7.0, "A", "B"),
        (at(10), 2, 2, 0.0, 0.0, "B", "B"),
    ],
    "strict_decode_gate": [(0, 4, 2, 15, 2), (1, 1, 0, None, 1)],
    "stream_top_profit": [
        (at(-5), "A", 2.0),
        (at(0), "B", 3.0),
        (at(5), "B", 3.0),
        (at(10), "C", -1.0),
    ],
}


@pytest.fixture(scope="module")
def market(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("market")
    return write_tables(folder, tick_history=HISTORY, topic_records=TOPIC)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(query_result, market, name):
    assert_same_rows(sorted_rows(query_result(name, market)), EXPECTED[name])
