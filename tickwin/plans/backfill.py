"""Maintenance jobs for stored history: compaction, replay backfills, restatement and export.

Every job writes under a caller-supplied folder and is safe to retry after a failure.
``lines`` are the numbered lines of replay files, from the stored table or ``sources.lines``.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from tickwin.functions.metrics import round_metric
from tickwin.functions.payloads import encode_payload
from tickwin.functions.times import MINUTES_PER_HOUR, period_number
from tickwin.operators.analyses import run_analyses, union_analyses
from tickwin.operators.decode import filter_accepted, decode_payloads, reject_undated
from tickwin.operators.skew import join_lookup
from tickwin.operators.ticks import (
    AMOUNTS,
    BAR_KEY,
    RECEIPT_ORDER,
    filter_complete_ticks,
    get_latest_bars,
    filter_finite_ticks,
    get_latest_per_key,
)
from tickwin.operators.windows import (
    SLIDING,
    Windows,
    aggregate_windows,
    compute_window_totals,
)
from tickwin.sinks.versioned import VersionedTable, replace_table
from tickwin.sources.lines import read_lines
from tickwin.sources.tables import read_replay_lines, read_tick_history
from tickwin.workspace import (
    SharedPath,
    materialize,
    make_unique_path,
    releasing_copies,
    temporary_folder,
)

# A reissued file sorts after the original, so its lines take precedence.
REPLAY_ORDER = ("file_name", "line_no")

_WINDOW_KEY = ["window_start", "symbol"]


def compact(ticks: DataFrame, folder: str) -> DataFrame:
    """Write the last received complete tick per symbol and timestamp to the ``compacted`` table.

    ``versions`` counts the distinct complete ticks for each key.
    """
    columns = ("tick_id", "received_at", *AMOUNTS)
    version_count = count_distinct("tick_id").alias("versions")
    bars = get_latest_per_key(
        filter_complete_ticks(ticks), BAR_KEY, RECEIPT_ORDER, columns, version_count
    )
    return replace_table(bars, f"{folder}/compacted")


def parse_replay_bars(lines: DataFrame) -> DataFrame:
    """Parse replay lines and return the latest finite bar per symbol and timestamp."""
    return get_latest_bars(
        filter_finite_ticks(filter_accepted(decode_payloads(lines, "line_text"))),
        REPLAY_ORDER,
    )


def backfill(lines: DataFrame, folder: str, windows: Windows = SLIDING) -> DataFrame:
    """Run the three analyses by event time, write a table for each and return their union.

    Rejected lines are written to ``quarantine``. Ticks are deduplicated by symbol and timestamp,
    keeping the latest. Lines are decoded only once.
    """
    decoded = reject_undated(decode_payloads(lines, "line_text"))
    is_rejected = col("reason").isNotNull()
    rejected_text = when(is_rejected, col("line_text")).alias("line_text")
    with temporary_folder(lines.sparkSession, "backfill") as temp_dir:
        decoded = decoded.select(
            *REPLAY_ORDER, *BAR_KEY, *AMOUNTS, "reason", rejected_text
        )
        decoded = materialize(decoded, "decoded", temp_dir)
        quarantine = decoded.filter(is_rejected).select(
            *REPLAY_ORDER, "reason", "line_text"
        )
        replace_table(quarantine, f"{folder}/quarantine")
        totals = compute_window_totals(
            get_latest_bars(filter_accepted(decoded), REPLAY_ORDER), windows
        )
        results = run_analyses(materialize(totals, "totals", temp_dir), windows)
        return union_analyses(
            {
                name: replace_table(df, f"{folder}/{name}")
                for name, df in results.items()
            }
        )


@releasing_copies
def backfill_folder(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Run ``backfill`` on a folder of JSON-lines files."""
    return backfill(read_lines(spark, input_folder), output_folder)


def store_bars(history: DataFrame, folder: str) -> VersionedTable:
    """Return the hour-partitioned ``bars`` table, initialized with history's finite bars if new."""
    bars = get_latest_bars(filter_finite_ticks(history)).withColumn(
        "outcome", lit("kept")
    )
    table = VersionedTable(
        f"{folder}/bars", bars.schema, part=period_number("ts", MINUTES_PER_HOUR)
    )
    table.write(bars, version=0)
    return table


def merge_bars(table: VersionedTable, replayed: DataFrame) -> None:
    """Upsert replayed bars into the ``store_bars`` table, rewriting only the affected partitions.

    ``outcome`` records the result of the last merge that included the bar: ``inserted``,
    ``updated`` or ``unchanged``. It stays ``kept`` for bars that were never replayed.
    """

    def merge_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
        new = col("new")
        is_unchanged = reduce(
            and_, [new[name].eqNullSafe(col(name)) for name in AMOUNTS]
        )
        outcome = (
            when(new.isNull(), col("outcome"))
            .when(col("outcome").isNull(), "inserted")
            .when(is_unchanged, "unchanged")
            .otherwise("updated")
        )
        amounts = [
            when(new.isNull(), col(n)).otherwise(new[n]).alias(n) for n in AMOUNTS
        ]
        nested_updates = updates.select(*BAR_KEY, struct(*AMOUNTS).alias("new"))
        return stored.join(nested_updates, list(BAR_KEY), "full").select(
            *BAR_KEY, *amounts, outcome.alias("outcome")
        )

    table.upsert(replayed, merge_updates)


def _build_metric_aggregates(windows: Windows, prefix: str = "") -> list[Column]:
    """Build the average close and profit aggregates from the prefixed open and close columns."""
    open_col = col(f"{prefix}open")
    close_col = col(f"{prefix}close")
    return [
        round_metric(F.sum(close_col) / windows.size_minutes).alias(
            f"{prefix}avg_close"
        ),
        round_metric(F.sum(close_col - open_col)).alias(f"{prefix}profit"),
    ]


def publish_windows(
    bars: DataFrame, folder: str, windows: Windows = SLIDING
) -> VersionedTable:
    """Return the hour-partitioned ``published_windows`` table, computed from ``bars`` if new."""
    metrics = aggregate_windows(bars, windows, *_build_metric_aggregates(windows))
    hour = period_number("window_start", MINUTES_PER_HOUR)
    table = VersionedTable(f"{folder}/published_windows", metrics.schema, part=hour)
    table.write(metrics, version=0)
    return table


@releasing_copies
def restate_windows(
    bars: DataFrame,
    replayed: DataFrame,
    table: VersionedTable,
    windows: Windows = SLIDING,
) -> DataFrame:
    """Restate the metrics published from ``bars`` using replayed bars, and return the changes.

    Only the time ranges affected by the replay are reaggregated. Old metrics are computed from
    the bars rather than read from the table, so a rerun returns the same changes.
    """
    replayed = materialize(replayed.select(*BAR_KEY, "open", "close"), "replayed")
    slide = period_number("ts", windows.slide_minutes)
    max_offset = windows.size_minutes // windows.slide_minutes - 1
    neighbor_slide = explode(
        sequence(col("slide") - max_offset, col("slide") + max_offset)
    ).alias("slide")
    affected_slides = (
        replayed.select(slide.alias("slide"))
        .distinct()
        .select(neighbor_slide)
        .distinct()
    )
    old_bars = join_lookup(
        bars.withColumn("slide", slide),
        materialize(affected_slides, "slides"),
        ("slide",),
        "left_semi",
    ).selectExpr(*BAR_KEY, "open AS old_open", "close AS old_close")
    merged = old_bars.join(replayed, list(BAR_KEY), "full").withColumns(
        {f"new_{name}": coalesce(name, f"old_{name}") for name in ("open", "close")}
    )

    def any_changed(*names: str) -> Column:
        return ~reduce(
            and_, [col(f"old_{n}").eqNullSafe(col(f"new_{n}")) for n in names]
        )

    changes = (
        aggregate_windows(
            merged,
            windows,
            *_build_metric_aggregates(windows, "old_"),
            *_build_metric_aggregates(windows, "new_"),
        )
        .filter(any_changed("avg_close", "profit"))
        .select(
            *_WINDOW_KEY, "old_avg_close", "new_avg_close", "old_profit", "new_profit"
        )
    )
    changes = materialize(changes, "restated")
    table.upsert(
        changes.selectExpr(
            *_WINDOW_KEY, "new_avg_close AS avg_close", "new_profit AS profit"
        ),
        lambda stored, updates: stored.join(
            updates, _WINDOW_KEY, "left_anti"
        ).unionByName(updates),
    )
    return changes


def apply_replay(history: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Update ``bars`` and ``published_windows`` from replay files and return the changed windows.

    Windows are restated before the bars are merged, so a retry after a failure between the two
    steps still detects the same changes.
    """
    spark = history.sparkSession
    bars_table = store_bars(history, folder)
    windows_table = publish_windows(bars_table.read(spark), folder)
    with temporary_folder(spark, "replay") as temp_dir:
        replayed = materialize(parse_replay_bars(lines), "bars", temp_dir)
        changes = restate_windows(bars_table.read(spark), replayed, windows_table)
        merge_bars(bars_table, replayed)
    return changes


@releasing_copies
def merge_folder(history: DataFrame, input_folder: str, folder: str) -> DataFrame:
    """Run ``apply_replay`` on a folder of JSON-lines files."""
    return apply_replay(history, read_lines(history.sparkSession, input_folder), folder)


def export_records(ticks: DataFrame, folder: str) -> DataFrame:
    """Deduplicate ticks by ``tick_id`` and encode them as keyed records, without validation.

    Writes the keyed records to ``records``, and the payloads to ``payloads`` as JSON-lines files
    that the loader and the backfill can read. Raises ``FileExistsError`` if either path exists.
    """
    spark = ticks.sparkSession
    targets = {
        name: SharedPath(spark, f"{folder}/{name}") for name in ("records", "payloads")
    }
    if any(target.exists() for target in targets.values()):
        raise FileExistsError(f"{folder} already holds an export")
    payload = encode_payload(col("symbol"), col("ts"), col("price_data"))
    records = ticks.dropDuplicates(["tick_id"]).select(
        "tick_id",
        "received_at",
        col("symbol").alias("record_key"),
        payload.alias("record_value"),
    )
    reader = spark.read.schema(records.schema)
    with temporary_folder(spark, "export", inside=folder) as staging_dir:
        records.write.parquet(f"{staging_dir}/records")
        reader.parquet(f"{staging_dir}/records").select("record_value").write.text(
            f"{staging_dir}/payloads"
        )
        for name, target in targets.items():
            SharedPath(spark, f"{staging_dir}/{name}").move_to(target)
    return reader.parquet(f"{folder}/records")


def compact_tick_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tick history with duplicates and superseded revisions removed."""
    return compact(
        read_tick_history(spark, data_dir), make_unique_path(spark, "compact")
    )


def replay_backfill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three analyses on the replay files, with reissued ticks replacing earlier ones."""
    return backfill(
        read_replay_lines(spark, data_dir), make_unique_path(spark, "backfill")
    )


def merge_replay_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with its outage backfilled and bars corrected from the replay files."""
    table = store_bars(
        read_tick_history(spark, data_dir), make_unique_path(spark, "merge")
    )
    merge_bars(table, parse_replay_bars(read_replay_lines(spark, data_dir)))
    return table.read(spark)


def restate_windows_after_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new average close and profit for windows changed by the replay files."""
    with temporary_folder(spark, "restate") as temp_dir:
        bars = get_latest_bars(filter_finite_ticks(read_tick_history(spark, data_dir)))
        bars = materialize(bars.select(*BAR_KEY, "open", "close"), "bars", temp_dir)
        table = publish_windows(bars, make_unique_path(spark, "restate"))
        return restate_windows(
            bars, parse_replay_bars(read_replay_lines(spark, data_dir)), table
        )


def export_wire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tick history as keyed JSON records that the streaming jobs can consume."""
    return export_records(
        read_tick_history(spark, data_dir), make_unique_path(spark, "export")
    )
