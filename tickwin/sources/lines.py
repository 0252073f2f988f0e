"""Readers for the directories of JSON Lines files that the feed supplies for backfills."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    url_decode,
    when,
)

from tickwin.operators.skew import join_lookup
from tickwin.sources.tables import create_file_stream_reader
from tickwin.workspace import SharedPath, materialize

# Files created by Spark and Hadoop: success markers, checksums and uncommitted output.
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|_temporary|\..*\.crc")


def _decode_file_name(name: Column | str) -> Column:
    """Decode a URI-encoded file name reported by Spark, preserving literal plus signs."""
    return url_decode(replace(name, lit("+"), lit("%2B")))


def _fail_on_hidden_files(spark: SparkSession, folder: str) -> None:
    """Raise if the directory contains hidden data files, which Spark would silently skip."""
    names = (
        path.rpartition("/")[2]
        for path in SharedPath(spark, f"{folder}/[._]*").matches()
    )
    if hidden := sorted(
        name for name in names if not _METADATA_FILE_PATTERN.fullmatch(name)
    ):
        raise ValueError(
            f"rename the files that start with '_' or '.': {', '.join(hidden)}"
        )


def stream_lines(
    spark: SparkSession, folder: str, max_batch_bytes: int = 256 << 30
) -> DataFrame:
    """Stream ``file_name`` and ``line_text`` from a directory, reading each file once.

    A file may also arrive as part files in a ``file_name=NAME`` directory, where any NAME is valid.
    """
    _fail_on_hidden_files(spark, folder)
    reader = create_file_stream_reader(spark).options(
        maxBytesPerTrigger=max_batch_bytes, recursiveFileLookup=True
    )
    partition_value = regexp_extract(
        "_metadata.file_path", "/file_name=([^/]+)/[^/]+$", 1
    )
    file_name = when(
        partition_value != "", _decode_file_name(partition_value)
    ).otherwise(col("_metadata.file_name"))
    return (
        reader.text(folder)
        .select(_decode_file_name(file_name), "value")
        .toDF("file_name", "line_text")
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files in a directory as ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Large files are read in parallel splits. A line's number is its position in its split plus the
    line counts of the file's earlier splits, so only those counts are sorted, never the lines.
    """
    _fail_on_hidden_files(spark, folder)
    split_keys = ["file_name", "split_start"]
    lines = spark.read.text(folder).select(
        _decode_file_name("_metadata.file_name").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("row_id"),
        col("value").alias("line_text"),
    )
    # Row IDs depend on the scan plan, so materialize them to give both uses the same values.
    lines = materialize(lines, "lines")
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    lines_before = F.sum("length").over(file_window) - col("length")
    split_offsets = (
        lines.groupBy(*split_keys)
        .agg(F.min("row_id").alias("first_id"), count("*").alias("length"))
        .select(*split_keys, (lines_before + 1 - col("first_id")).alias("shift"))
    )
    return join_lookup(
        lines, materialize(split_offsets, "line-shifts"), split_keys
    ).select("file_name", (col("row_id") + col("shift")).alias("line_no"), "line_text")
