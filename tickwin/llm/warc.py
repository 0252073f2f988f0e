"""Read plain or gzipped WARC archives (ISO 28500) into one row per record."""

import gzip
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tickwin.llm.arrays import CHUNK_BYTES

# Maps output columns to WARC header fields.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "profile": "warc-profile",
    "payload_digest": "warc-payload-digest",
}

_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        **dict.fromkeys(_FIELDS, pa.string()),
        "truncated": pa.bool_(),
        "status": pa.int32(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all archives under ``path``. Each task holds one raw file in memory at a time."""
    return parse_archives(spark.read.format("binaryFile").load(path))


def parse_archives(archives: DataFrame) -> DataFrame:
    """Parse WARC records from a DataFrame with ``path`` and ``content`` columns.

    HTTP responses are split into ``status``, ``headers`` (lowercase names) and ``payload``, which
    keeps its transfer and content encodings. For other records, the payload is the whole block.
    Unparseable dates become null. Corrupt data produces a row with an ``error``, and parsing
    resumes at the next record, if any. Null or empty archives produce no rows.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in _iter_records(content.as_py() or b""):
                    rows.append(record | {"archive": path})
                    buffered_bytes += 512 + len(record.get("payload", b""))
                    if buffered_bytes > CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    records = archives.select("path", "content").mapInArrow(
        parse_batches, from_arrow_schema(_SCHEMA)
    )
    return records.withColumn("captured_at", col("captured_at").try_cast("timestamp"))


def _iter_records(content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    is_resyncing = False
    try:
        for line in stream:
            if line.startswith(b"WARC/1."):
                record = _parse_record(stream)
                is_resyncing = "error" in record
                yield record
            elif line.strip() and not is_resyncing:
                is_resyncing = True
                yield {"error": "text outside a record"}
    except (OSError, EOFError, zlib.error):
        yield {"error": "broken compression"}


def _parse_record(stream: BinaryIO) -> dict:
    fields = dict(_parse_header_fields(stream))
    record = {column: fields.get(name) for column, name in _FIELDS.items()}
    length = fields.get("content-length", "")
    if not length.isdecimal() or len(length) > 9:
        return record | {"error": "no usable content length"}
    block = stream.read(int(length))
    if len(block) < int(length):
        return record | {"error": "cut short"}
    record["truncated"] = "warc-truncated" in fields
    if not block.startswith(b"HTTP/"):
        return record | {"headers": [], "payload": block}
    message = io.BytesIO(block)
    status_code = b"".join(message.readline().split()[1:2])
    record["status"] = (
        int(status_code) if len(status_code) == 3 and status_code.isdigit() else None
    )
    return record | {
        "headers": _parse_header_fields(message),
        "payload": message.read(),
    }


def _parse_header_fields(stream: BinaryIO) -> list[tuple[str, str]]:
    """Parse header fields up to the next empty line, unfolding continuation lines."""
    fields = []
    for raw_line in stream:
        line = raw_line.decode(errors="replace").rstrip("\r\n")
        if not line:
            break
        if line[0] in " \t" and fields:
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields.append((name.strip().lower(), value.strip()))
    return fields
