"""Tests for physical plan properties that do not affect results but matter at scale."""

import pytest

from tickwin.catalog import QUERIES
from tickwin.operators.decode import filter_accepted, decode_payloads, reject_untimely
from tickwin.operators.ticks import filter_finite_ticks
from tickwin.sources.tables import LIVE_TOPIC, read_topic_records


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables, plan_of):
    plan = plan_of(QUERIES["market_window_summary"](spark, small_tables), "formatted")
    assert "GreaterThan(price_data.close,0.0)" in plan
    [read_schema] = [
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    ]
    assert not any(
        column in read_schema for column in ("tick_id", "received_at", "high", "low")
    )


def test_filters_on_decoded_fields_do_not_reparse_json(spark, small_tables, plan_of):
    decoded = decode_payloads(read_topic_records(spark, small_tables, LIVE_TOPIC))
    plan = plan_of(
        filter_finite_ticks(filter_accepted(reject_untimely(decoded))), "formatted"
    )
    assert plan.count("from_json(") == 4
    assert f"EqualTo(topic,{LIVE_TOPIC})" in plan


def test_rank_limit_is_applied_before_shuffle(spark, small_tables, plan_of):
    assert "row_number(), 3, Partial" in plan_of(
        QUERIES["top_movers_board"](spark, small_tables)
    )


@pytest.mark.parametrize(
    "query",
    [
        "history_top_volume",
        "window_size_sweep",
        "price_candles",
        "moving_average_bands",
        "exponential_moving_average",
        "watermark_drop_audit",
    ],
)
def test_history_is_scanned_once(spark, small_tables, plan_of, query):
    result = QUERIES[query](spark, small_tables)
    result.collect()
    final_plan = plan_of(result).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1
