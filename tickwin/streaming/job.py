"""Run a streaming job continuously or until all available data is processed."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH_INTERVAL = "1 minute"

# Downstream queries idle until the source query commits, so frequent polling is cheap and keeps
# latency low.
_DOWNSTREAM_INTERVAL = "2 seconds"


def create_checkpointed_writer(
    stream_df: DataFrame, folder: str, name: str
) -> DataStreamWriter:
    """Return a stream writer that checkpoints its offsets and state in the job's folder."""
    return stream_df.writeStream.option(
        "checkpointLocation", f"{folder}/checkpoints/{name}"
    )


def run_writes_concurrently(spark: SparkSession, *writes: Callable[[], object]) -> None:
    """Run a batch's independent writes concurrently in its job group and wait for all of them.

    If one write fails the others may still succeed, so each must be idempotent.
    """
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    for future in futures:
        future.result()


@dataclass(frozen=True)
class StreamJob:
    """A source query, the downstream queries that consume its output, and the result table."""

    first: DataStreamWriter
    result: Callable[[SparkSession], DataFrame]
    followers: Sequence[DataStreamWriter] = ()

    def catch_up(self) -> None:
        """Process all data available since the last checkpoint, then stop."""
        for stage in ([self.first], self.followers):
            with _running_queries(
                [writer.trigger(availableNow=True) for writer in stage]
            ) as queries:
                for query in queries:
                    query.awaitTermination()

    @contextmanager
    def running(
        self,
        interval: str = BATCH_INTERVAL,
        downstream_interval: str = _DOWNSTREAM_INTERVAL,
    ) -> Iterator[list[StreamingQuery]]:
        """Start the queries with processing-time triggers and stop them on exit."""
        downstream = [
            writer.trigger(processingTime=downstream_interval)
            for writer in self.followers
        ]
        with _running_queries(
            [self.first.trigger(processingTime=interval), *downstream]
        ) as queries:
            yield queries

    def run_until_stopped(self, interval: str = BATCH_INTERVAL) -> None:
        """Run until interrupted or until any query terminates, raising its error if it failed."""
        with self.running(interval) as queries:
            while not any(query.awaitTermination(1) for query in queries):
                continue


@contextmanager
def _running_queries(
    writers: Sequence[DataStreamWriter],
) -> Iterator[list[StreamingQuery]]:
    queries = []
    try:
        for writer in writers:
            queries.append(writer.start())
        yield queries
    finally:
        for query in queries:
            query.stop()
