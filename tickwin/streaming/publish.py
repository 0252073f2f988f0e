"""Output stage of the reporting jobs: append result rows to a table and emit their messages."""

import json
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit
from pyspark.sql.streaming import DataStreamWriter

from tickwin.functions.times import MINUTES_PER_DAY
from tickwin.operators.analyses import PREVIEW_TICKS, preview_payloads
from tickwin.sinks.append import AppendTable
from tickwin.sinks.versioned import VersionedTable
from tickwin.streaming.job import create_checkpointed_writer
from tickwin.workspace import stored_copy

BatchTransform = Callable[[DataFrame], DataFrame]
OutputCallback = Callable[[str], None]
Publisher = tuple[DataStreamWriter, AppendTable]


def print_line(line: str) -> None:
    """Print and flush a line in one write, so output from other queries cannot interleave."""
    print(f"{line}\n", end="", flush=True)


def create_batch_publisher(
    stream_df: DataFrame, transform: BatchTransform, folder: str, name: str
) -> Publisher:
    """Return a writer that appends ``transform(batch_df)`` to the table ``name``, and the table."""
    table = AppendTable(f"{folder}/{name}", transform(stream_df).schema)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(transform(batch_df), batch_id)

    return (
        create_checkpointed_writer(stream_df, folder, name).foreachBatch(publish_batch),
        table,
    )


def create_window_publisher(
    totals_df: DataFrame,
    transform: BatchTransform,
    folder: str,
    name: str,
    show: OutputCallback | None = None,
) -> Publisher:
    """Like ``create_batch_publisher``, for ``compute_window_totals`` on a watermarked stream.

    A window's totals are emitted once, in a single batch, when the window closes and Spark evicts
    its state, so ``transform`` can rank symbols with ordinary batch operations. ``show`` is called
    with each new row's ``message`` after the row is written.
    """
    # Drop windows that contained only heartbeats.
    totals_df = totals_df.filter(col("tick_count") > 0)
    table = AppendTable(f"{folder}/{name}", transform(totals_df).schema)
    spark = totals_df.sparkSession

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Coalesce to fewer tasks, since each one reports all state store metrics to the driver.
        batch_df = batch_df.coalesce(spark.sparkContext.defaultParallelism)
        # Materializing advances the state even if the batch is empty or already published.
        # AQE is disabled in the batch's session, so read the copy with the stream's session.
        with stored_copy(batch_df, folder, spark) as materialized_df:
            if not materialized_df.isEmpty():
                _write_and_emit(table, transform(materialized_df), batch_id, show)

    return (
        create_checkpointed_writer(totals_df, folder, name).foreachBatch(publish_batch),
        table,
    )


def create_preview_publisher(
    decoded_df: DataFrame, folder: str, show: OutputCallback | None = None
) -> Publisher:
    """Return a publisher that appends the first payloads of each minute to the ``preview`` table.

    Each batch's lines are emitted immediately. If a minute continues in a later batch, that batch
    only fills the remaining quota. ``previewed_minutes`` tracks counts for a day's worth of minutes.
    """
    table = AppendTable(f"{folder}/preview", preview_payloads(decoded_df).schema)
    counts_table = VersionedTable(
        f"{folder}/previewed_minutes", "batch_start timestamp, taken int"
    )
    prior_count = coalesce(
        F.max("taken").over(Window.partitionBy("batch_start")), lit(0)
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        prior_counts_df = counts_table.read(batch_df.sparkSession, before=batch_id)
        preview_df = (
            preview_payloads(batch_df)
            .unionByName(prior_counts_df, allowMissingColumns=True)
            .withColumn("place", col("place") + prior_count)
            .filter(col("place") <= PREVIEW_TICKS)
        )
        _write_and_emit(table, preview_df.drop("taken"), batch_id, show)
        appended_df = table.read(batch_df.sparkSession, batch_id).selectExpr(
            "batch_start", "place AS taken"
        )
        counts_df = (
            prior_counts_df.union(appended_df)
            .groupBy("batch_start")
            .agg(F.max("taken").alias("taken"))
        )
        counts_table.write(
            counts_df.orderBy(desc("batch_start")).limit(MINUTES_PER_DAY), batch_id
        )

    return (
        create_checkpointed_writer(decoded_df, folder, "preview").foreachBatch(
            publish_batch
        ),
        table,
    )


def _write_and_emit(
    table: AppendTable, df: DataFrame, batch_id: int, show: OutputCallback | None
) -> None:
    """Append a batch to the table and emit its messages at least once.

    The batch is marked as shown only after its last message, so a crash loses none of them.
    """
    table.append(df, batch_id)
    if (
        show is None
        or (shown_marker := table.marker(df.sparkSession, batch_id, "shown")).exists()
    ):
        return
    written_df = table.read(df.sparkSession, batch_id)
    sort_cols = [
        name for name, _ in sorted(written_df.dtypes, key=lambda c: c[1] != "timestamp")
    ]
    for lines in _iter_line_chunks(written_df.orderBy(*sort_cols).select("message")):
        # For stdout, emit the whole chunk in a single write.
        for text in ["\n".join(lines)] if show is print_line else lines:
            show(text)
    shown_marker.make_folder()


def _iter_line_chunks(messages_df: DataFrame) -> Iterator[list[str]]:
    """Fetch messages in order, compressed and one partition at a time to limit driver memory."""

    def compress_batches(batches):
        for batch in batches:
            if batch.num_rows:
                text = json.dumps(batch["message"].to_pylist())
                yield pa.record_batch({"block": [zlib.compress(text.encode())]})

    for row in messages_df.mapInArrow(
        compress_batches, "block binary"
    ).toLocalIterator():
        yield json.loads(zlib.decompress(row.block))
