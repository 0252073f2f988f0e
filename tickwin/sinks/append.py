"""Append-only streaming sink with one directory per micro-batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickwin.workspace import SharedPath, read_folders, write_atomically


@dataclass(frozen=True)
class AppendTable:
    """A plain Parquet table, partitioned by ``batch_id`` and then by the ``partition_by`` columns.

    Batch writes are atomic and idempotent: when Spark retries a batch after a failure, the write is
    skipped if the batch directory already exists.
    """

    path: str
    schema: StructType | str
    partition_by: Sequence[str] = ()

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Write one batch. Return False without evaluating ``df`` if the batch already exists."""
        if SharedPath(df.sparkSession, self._folder(batch_id)).exists():
            return False
        write_atomically(df, self._folder(batch_id), self.partition_by)
        return True

    def read(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """Read the whole table, or a single batch if ``batch_id`` is given."""
        path = self.path if batch_id is None else self._folder(batch_id)
        paths = [path] if SharedPath(spark, path).exists() else []
        return read_folders(spark, paths, self.schema).drop("batch_id")

    def marker(self, spark: SparkSession, batch_id: int, name: str) -> SharedPath:
        """Return the marker path for recording a completed step of a batch. Readers ignore it."""
        return SharedPath(spark, f"{self._folder(batch_id)}/_{name}")

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"
