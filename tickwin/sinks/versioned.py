"""Versioned table supporting overwrites and upserts, which plain Parquet cannot do safely."""

import re
from collections import deque
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickwin.workspace import SharedPath, read_folders, stored_copy, write_atomically

# Retain a superseded version for this many further writes so that in-flight reads can finish.
GRACE_WRITES = 10

_UNPARTITIONED = ""


class VersionedTable:
    """A table where each write adds a directory (``v0``, ``v1``, ...) and reads use the latest.

    ``part`` partitions the table by time. It must be a non-null integer or date expression, such as
    an hour index. Each version then holds only the partitions it changed, and reads use the latest
    version of each partition.

    A version is staged and then renamed into place, so an interrupted job leaves the table
    unchanged. Writes with an explicit version are idempotent: only the first takes effect. Only one
    writer is supported at a time, and it deletes only versions that it wrote and has superseded.
    """

    def __init__(
        self,
        path: str,
        schema: StructType | str | None = None,
        part: Column | None = None,
    ):
        self.path = path
        self.schema = schema
        self._part = part
        self._parts_of: dict[int, list[str]] = {}
        self._written: set[int] = set()
        self._in_use: deque[set[int]] = deque(maxlen=GRACE_WRITES + 1)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot just ``before`` a recent version."""
        return self._load(spark, self._current(spark, before))

    def read_parts(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that rows of ``df`` map to. Requires a partitioned table."""
        snapshot = self._current(df.sparkSession)
        affected_parts = {
            f"part={row[0]}" for row in df.select(self._part).distinct().collect()
        }
        return self._load(
            df.sparkSession, {n: snapshot[n] for n in affected_parts & snapshot.keys()}
        )

    def superseded(self, spark: SparkSession) -> list[str]:
        """List the version directories unreferenced for the last ``GRACE_WRITES`` writes.

        These are left over from earlier runs and are safe for the table's owner to delete.
        """
        versions = self._versions(spark)
        recent_snapshots = [
            self._current(spark, version + 1)
            for version in versions[-GRACE_WRITES - 1 :]
        ]
        retained = {
            *versions[-1:],
            *(version for parts in recent_snapshots for version in parts.values()),
        }
        return [
            self._folder(version) for version in versions if version not in retained
        ]

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned."""
        spark = df.sparkSession
        version = self._unwritten(spark, version)
        if version is None:
            return
        if self._part is None:
            write_atomically(df, self._folder(version))
        else:
            # Coalesce small partitions and split large ones to produce reasonably sized files.
            rebalanced = df.withColumn("part", self._part).hint("rebalance", "part")
            write_atomically(rebalanced, self._folder(version), ("part",))
        self._written.add(version)
        self._clear_superseded(spark)

    def upsert(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        version: int | None = None,
        reach: DataFrame | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``changes`` as ``merge_fn(existing rows, changes)``.

        The changes are materialized to find those partitions, unless the caller passes ``reach``: a
        DataFrame that is cheap to read and has at least one row in every affected partition.
        """
        spark = changes.sparkSession
        version = self._unwritten(spark, version)
        if version is None:
            return
        snapshot = self._current(spark)
        if self._part is None or not snapshot:
            self.write(merge_fn(self._load(spark, snapshot), changes), version)
        elif reach is not None:
            self.write(merge_fn(self.read_parts(reach), changes), version)
        else:
            with stored_copy(changes, self.path) as staged_changes:
                self.write(
                    merge_fn(self.read_parts(staged_changes), staged_changes), version
                )

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version}"

    def _versions(self, spark: SparkSession) -> list[int]:
        names = SharedPath(spark, self.path).names()
        return sorted(int(name[1:]) for name in names if re.fullmatch(r"v\d+", name))

    def _unwritten(self, spark: SparkSession, version: int | None) -> int | None:
        """Return the version to write, or None if ``version`` or a later one already exists."""
        next_version = max(self._versions(spark), default=-1) + 1
        if version is None:
            return next_version
        return version if version >= next_version else None

    def _current(
        self, spark: SparkSession, before: int | None = None
    ) -> dict[str, int]:
        """Map each partition to its latest version."""
        snapshot = {}
        for version in self._versions(spark):
            if before is not None and version >= before:
                break
            if version not in self._parts_of:
                names = SharedPath(spark, self._folder(version)).names()
                unpartitioned = (
                    [_UNPARTITIONED]
                    if any(name.endswith(".parquet") for name in names)
                    else []
                )
                self._parts_of[version] = unpartitioned or [
                    n for n in names if n.startswith("part=")
                ]
            snapshot.update(dict.fromkeys(self._parts_of[version], version))
        return snapshot

    def _load(self, spark: SparkSession, parts: dict[str, int]) -> DataFrame:
        paths = [f"{self._folder(version)}/{name}" for name, version in parts.items()]
        return read_folders(spark, paths, self.schema)

    def _clear_superseded(self, spark: SparkSession) -> None:
        self._in_use.append(set(self._current(spark).values()))
        for version in self._written.difference(*self._in_use):
            SharedPath(spark, self._folder(version)).remove()
            self._written.remove(version)
            del self._parts_of[version]


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = VersionedTable(path, df.schema)
    table.write(df)
    return table.read(df.sparkSession)
