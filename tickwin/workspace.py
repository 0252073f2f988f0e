"""Folders on storage that the whole cluster shares.

Intermediate results live under ``spark.checkpoint.dir``, so losing an executor loses none of them.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Where ``materialize`` writes within a block of ``short_lived_copies``.
_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


class SharedPath:
    """The few file operations that jobs need, on any file system that Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Names directly inside this folder; none if it does not exist."""
        if not self.exists():
            return []
        # Fetched as one text, since asking for each name takes several round trips to the JVM.
        entries = self._files.listStatus(self._path)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        text = getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        return [path.rpartition("/")[2] for path in text.split("\0") if path]

    def matches(self) -> list[str]:
        """The paths that this one matches as a pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or []
        ]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "SharedPath") -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self._path} to {target._path}")

    def remove(self) -> None:
        """Delete a folder. Only for those that the caller itself made in this run."""
        self._files.delete(self._path, True)


def get_shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder. Only a local session may go without naming one."""
    context = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="tickwin-")


def make_unique_path(spark: SparkSession, label: str) -> str:
    """A path in the shared folder that nothing has used."""
    return f"{get_shared_root(spark)}/tickwin-{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(
    spark: SparkSession, label: str, inside: str | None = None
) -> Iterator[str]:
    """Make a new folder, and remove it when the block ends.

    It lies in the shared folder, or ``inside`` a table under a name that Spark's readers skip.
    """
    folder = (
        f"{inside}/_{label}-{uuid.uuid4().hex}"
        if inside
        else make_unique_path(spark, label)
    )
    made = SharedPath(spark, folder)
    made.make_folder()
    try:
        yield folder
    finally:
        made.remove()


def materialize(frame: DataFrame, label: str, folder: str | None = None) -> DataFrame:
    """Compute ``frame`` now and continue from a stored copy, in ``folder`` or the shared folder.

    This cuts the lineage, and Spark learns the true size, so it broadcasts the copy in a join only
    if it is under ``spark.sql.autoBroadcastJoinThreshold``.
    """
    spark = frame.sparkSession
    folder = folder or _scratch_folder.get()
    path = (
        f"{folder}/{label}-{uuid.uuid4().hex}"
        if folder
        else make_unique_path(spark, label)
    )
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def short_lived_copies(spark: SparkSession) -> Iterator[None]:
    """Remove what this thread materializes in the block, unless it names a folder, at the end."""
    with temporary_folder(spark, "scratch") as folder:
        outer = _scratch_folder.set(folder)
        try:
            yield
        finally:
            _scratch_folder.reset(outer)


def releasing_copies(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function store only its result, and remove all else that it has materialized.

    Its first argument is a session or a frame. The copies also go if it fails.
    """

    @wraps(job)
    def run(first: SparkSession | DataFrame, *arguments, **options) -> DataFrame:
        spark = first.sparkSession if isinstance(first, DataFrame) else first
        lasting = _scratch_folder.get() or make_unique_path(spark, "result")
        with short_lived_copies(spark):
            return materialize(
                job(first, *arguments, **options), job.__name__.strip("_"), lasting
            )

    return run


def write_atomically(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: int | str
) -> None:
    """Write a new Parquet folder aside and rename it into place, so it is whole or absent."""
    spark = rows.sparkSession
    with temporary_folder(spark, "writing", inside=path.rpartition("/")[0]) as aside:
        rows.write.options(**options).partitionBy(list(partition_by)).parquet(
            f"{aside}/rows"
        )
        SharedPath(spark, f"{aside}/rows").move_to(SharedPath(spark, path))


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str | None
) -> DataFrame:
    """The Parquet files in these folders. With a schema there need not be any."""
    if schema is None:
        return spark.read.parquet(*paths)
    if not paths:
        # The limit tells the optimizer that there are no rows, so unions and joins fall away.
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a frame that the block uses more than once."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def stored_copy(
    frame: DataFrame, inside: str, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Compute ``frame`` now, and lend the block a copy that lies ``inside`` a job's folder.

    A cache keeps the frame's plan and all its shuffle partitions, however few rows there are, and
    every use pays for both. The copy has neither, and another session can be its ``reader``.
    """
    spark = reader or frame.sparkSession
    with temporary_folder(spark, "copy", inside) as folder:
        frame.write.parquet(f"{folder}/rows")
        yield read_folders(spark, [f"{folder}/rows"], frame.schema)
