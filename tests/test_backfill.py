"""Test file and stored-history jobs on synthetic inputs with some intentionally malformed lines."""

import json
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest

from tests.build import (
    at,
    crash_before_commit,
    make_table_df,
    make_file_lines,
    payload,
    make_tick,
    make_ticks_df,
)
from tests.compare import assert_tables_equal, assert_same_rows, sorted_rows
from tickwin.functions.payloads import BAR_FIELDS
from tickwin.operators.decode import decode_payloads
from tickwin.operators.ticks import AMOUNTS
from tickwin.plans import backfill
from tickwin.session import derive_session
from tickwin.sinks.versioned import VersionedTable
from tickwin.sources.lines import read_lines
from tickwin.sources.tables import read_tick_history
from tickwin.streaming.loader import load_folder


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


@pytest.fixture
def output(tmp_path):
    return tmp_path / "out"


def read_versioned_table(spark, path):
    return VersionedTable(str(path)).read(spark)


def test_preserves_line_numbers_across_file_splits(spark, inbox):
    lines = [f"line {number}" * (number % 3) for number in range(1, 400)]
    (inbox / "a b+c%.jsonl").write_text("\n".join(lines) + "\n")
    (inbox / "short.jsonl").write_text("only")
    session = derive_session(spark, {"spark.sql.files.maxPartitionBytes": "500"})
    expected = [("a b+c%.jsonl", *line) for line in enumerate(lines, 1)]
    assert sorted_rows(read_lines(session, str(inbox))) == [
        *expected,
        ("short.jsonl", 1, "only"),
    ]


def test_each_file_is_loaded_exactly_once(spark, inbox, output):
    (inbox / "one.jsonl").write_text(
        "\n".join([payload("A", -1), " \t", "oops", payload("A", 1)])
    )
    load_folder(spark, str(inbox), str(output))
    crash_before_commit(output)
    (inbox / "two.jsonl").write_text("\n".join([payload("A", 1), payload("A", None)]))

    assert sorted_rows(load_folder(spark, str(inbox), str(output))) == [
        ("one.jsonl", 4, 1, 2, 1, at(-1), at(1)),
        ("two.jsonl", 2, 0, 1, 1, at(1), at(1)),
    ]
    ticks = spark.read.parquet(str(output / "ticks"))
    expected_daily_counts = [(date(2025, 3, 8), 1), (date(2025, 3, 9), 2)]
    assert sorted_rows(ticks.groupBy("tick_date").count()) == expected_daily_counts
    quarantine = spark.read.parquet(str(output / "quarantine")).select(
        "file_name", "reason"
    )
    assert sorted_rows(quarantine) == [
        ("one.jsonl", "not_json_object"),
        ("two.jsonl", "no_time"),
    ]


def test_error_lists_hidden_files_spark_would_skip(spark, inbox, output):
    for name in ("a.jsonl", "_b.jsonl", ".c.jsonl", "_SUCCESS"):
        (inbox / name).write_text(payload("A", 1))
    for job in (load_folder, backfill.backfill_folder):
        with pytest.raises(ValueError, match=r": \.c\.jsonl, _b\.jsonl$"):
            job(spark, str(inbox), str(output))


def test_loads_part_files_from_escaped_file_name_partition(spark, inbox, output):
    (partition_dir := inbox / "file_name=_a%3Ab+ c.jsonl").mkdir()
    for minute in (1, 2):
        (partition_dir / f"part-{minute}").write_text(payload("A", minute))
        report = load_folder(spark, str(inbox), str(output))
    assert sorted_rows(report) == [("_a:b+ c.jsonl", 2, 0, 2, 0, at(1), at(2))]


def test_backfill_rerun_overwrites_results(spark, inbox, output):
    (inbox / "day-r1.jsonl").write_text(
        f"{payload('A', 1, 10.0)}\noops\n{payload('A', 1, 20.0)}"
    )
    backfill.backfill_folder(spark, str(inbox), str(output))
    assert sorted_rows(
        read_versioned_table(spark, output / "moving_average").select("metric")
    ) == [(2.0,), (2.0,)]

    (inbox / "day-r2.jsonl").write_text(payload("A", 1, 30.0, volume=-7.0))
    backfill.backfill_folder(spark, str(inbox), str(output))
    assert sorted_rows(
        read_versioned_table(spark, output / "moving_average").select("metric")
    ) == [(3.0,), (3.0,)]
    assert sorted_rows(read_versioned_table(spark, output / "top_volume")) == [
        (at(0), "A", 7.0)
    ]
    rejected_row = ("day-r1.jsonl", 2, "not_json_object", "oops")
    assert sorted_rows(read_versioned_table(spark, output / "quarantine")) == [
        rejected_row
    ]


def test_compaction_is_idempotent_with_duplicate_rows(spark, awkward_tables, output):
    ticks = read_tick_history(spark, awkward_tables)
    first_result = backfill.compact(ticks, str(output)).toArrow()
    assert_tables_equal(backfill.compact(ticks.union(ticks), str(output)), first_result)


def test_replay_can_be_retried_after_partial_failure(
    spark, output, tmp_path, monkeypatch
):
    history = make_ticks_df(
        spark,
        make_tick("A", -200, 5.0),
        make_tick("A", 58, 10.0),
        make_tick("A", 61, 20.0),
    )
    replay_lines = make_file_lines(
        "fix.jsonl", payload("A", 61, 30.0), payload("B", 61, 40.0)
    )

    def run_replay():
        return backfill.apply_replay(
            history, make_table_df(spark, "replay_lines", replay_lines), str(output)
        )

    def inject_failure(*_):
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(backfill, "merge_bars", inject_failure)
        run_replay()
    assert run_replay().count() == 4
    assert run_replay().count() == 0

    bars = read_versioned_table(spark, output / "bars")
    assert sorted_rows(bars.select("close")) == [(5.0,), (10.0,), (30.0,), (40.0,)]
    recomputed = backfill.publish_windows(bars, str(tmp_path / "afresh")).read(spark)
    assert_tables_equal(
        read_versioned_table(spark, output / "published_windows"), recomputed
    )


def test_exported_payloads_round_trip_to_stored_ticks(spark, awkward_tables, output):
    ticks = read_tick_history(spark, awkward_tables)
    records = backfill.export_records(ticks, str(output)).collect()
    originals = pq.read_table(f"{awkward_tables}/tick_history.parquet").to_pylist()
    originals_by_id = {row["tick_id"]: row for row in originals}
    assert sorted(record.tick_id for record in records) == sorted(originals_by_id)

    for record in records:
        original = originals_by_id[record.tick_id]
        fields = json.loads(record.record_value, parse_constant=pytest.fail)
        assert fields.get("symbol") == record.record_key == original["symbol"]
        timestamp = fields.get("timestamp") and datetime.fromisoformat(
            fields["timestamp"]
        )
        assert timestamp == original["ts"] and (
            timestamp is None or timestamp.tzinfo == UTC
        )
        assert ("priceData" in fields) == (original["price_data"] is not None)
        for name in BAR_FIELDS if "priceData" in fields else ():
            amount = fields["priceData"].get(name)
            expected_amount = original["price_data"][name]
            assert repr(amount if amount is None else float(amount)) == repr(
                expected_amount
            )

    decoded = decode_payloads(read_lines(spark, str(output / "payloads")), "line_text")
    columns = ("symbol", "ts", *AMOUNTS)
    expected = ticks.dropDuplicates(["tick_id"]).select(*columns)
    assert decoded.select(*columns).exceptAll(expected).isEmpty()
    assert_same_rows(
        sorted_rows(decoded.groupBy("well_formed").count()),
        [(True, len(originals_by_id))],
    )
