"""Finds duplicate fingerprints at scale while keeping shuffles small.

Most fingerprints in a corpus are unique, and one Spark row each would take several times the size
of the text. Instead, each task packs fingerprints with the same destination into one row, at about
five bytes each. Fan-out is capped to keep these packets full, so larger bucket counts need one or
two extra shuffles.

A fingerprint seen twice within a task is a known duplicate. Only one representative is sent to its
bucket and the rest are distributed by document, so a hot fingerprint cannot cause skew.
"""

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwin.llm.arrays import (
    mix64,
    with_memory_release,
    run_start_mask,
    iter_text_chunks,
)

# Maps a chunk of texts to parallel arrays of unsigned 64-bit fingerprints, row indices and tags.
Fingerprinter = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]

ENTRIES_PER_BUCKET = 1_000_000
MOST_FAN_OUT = 1_024

# ``bucket`` is relative to the start of the packet's destination bucket range.
_ENTRY_DTYPE = np.dtype(
    [
        ("bucket", "<u4"),
        ("check", "<u4"),
        ("doc_id", "<i8"),
        ("tag", "<i4"),
        ("repeated", "?"),
    ]
)
_PACKET_SCHEMA = "bucket long, entries long, packet binary"


def find_duplicate_fingerprints(
    docs: DataFrame, fingerprinter: Fingerprinter, expected: int
) -> DataFrame:
    """Return ``doc_id`` and ``tag`` for every occurrence of a duplicate fingerprint.

    ``expected`` is the estimated fingerprint count and determines the number of buckets. Only 32
    bits are compared within a bucket, giving a false positive rate of one in a few thousand at any
    corpus size. There are no false negatives, but callers must verify the candidates.
    """
    min_buckets = 2 + expected // ENTRIES_PER_BUCKET
    num_shuffles = math.ceil(math.log(min_buckets, MOST_FAN_OUT))
    fan_out = math.ceil(min_buckets ** (1 / num_shuffles))
    num_buckets = fan_out**num_shuffles

    def build_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            keys, rows, tags = fingerprinter(chunk["text"])
            entries = np.zeros(len(keys), _ENTRY_DTYPE)
            entries["bucket"], entries["check"] = (keys >> 32) % num_buckets, keys
            entries["doc_id"], entries["tag"] = chunk["doc_id"].to_numpy()[rows], tags
            if len(entries):
                yield from _partition_entries(
                    entries, 0, num_buckets, fan_out
                ).to_batches()

    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")
    packets = texts.mapInArrow(build_packets, _PACKET_SCHEMA)
    for remaining_shuffles in reversed(range(1, num_shuffles)):
        repartitioner = _make_repartitioner(fan_out**remaining_shuffles, fan_out)
        packets = packets.groupBy("bucket").applyInArrow(repartitioner, _PACKET_SCHEMA)
    find_duplicates = with_memory_release(_find_bucket_duplicates)
    return packets.groupBy("bucket").applyInArrow(
        find_duplicates, "doc_id long, tag int"
    )


def _mark_first_and_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for one occurrence of each key and for all occurrences of duplicate keys."""
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    is_first, is_duplicate = np.empty((2, len(keys)), bool)
    is_first[order] = is_run_start
    is_duplicate[order] = ~(is_run_start & np.append(is_run_start[1:], True))
    return is_first, is_duplicate


def _partition_entries(
    entries: np.ndarray, first_bucket: int, num_buckets: int, fan_out: int
) -> pa.Table:
    """Split a bucket range into ``fan_out`` partitions and pack the entries for each one."""
    keys = (entries["bucket"].astype(np.uint64) << 32) | entries["check"]
    is_first, is_duplicate = _mark_first_and_duplicates(keys)
    target_bucket = entries["bucket"].copy()
    target_bucket[~is_first] = (
        mix64(entries["doc_id"][~is_first].view(np.uint64)) % num_buckets
    )
    buckets_per_partition = num_buckets // fan_out
    partition, entries["bucket"] = np.divmod(target_bucket, buckets_per_partition)
    entries["repeated"] |= is_duplicate

    order = np.argsort(partition.astype(np.uint16), kind="stable")
    starts = np.flatnonzero(run_start_mask(partition[order]))
    packets = list(map(_pack, np.split(entries.take(order), starts[1:])))
    # Salt the shuffle key, since any bucket in a packet's partition can forward it.
    salts = np.array(list(map(zlib.crc32, packets))) % buckets_per_partition
    return pa.table(
        {
            "bucket": first_bucket
            + salts
            + partition[order[starts]] * buckets_per_partition,
            "entries": np.diff(starts, append=len(entries)),
            "packet": packets,
        }
    )


def _make_repartitioner(
    num_buckets: int, fan_out: int
) -> Callable[[pa.Table], pa.Table]:
    def repartition_packets(packets: pa.Table) -> pa.Table:
        first_bucket = packets["bucket"][0].as_py() // num_buckets * num_buckets
        return _partition_entries(_unpack(packets), first_bucket, num_buckets, fan_out)

    return repartition_packets


def _pack(entries: np.ndarray) -> bytes:
    """Transpose entries into byte planes and compress, so constant bytes take almost no space."""
    planes = entries.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(packets: pa.Table) -> np.ndarray:
    buffer = bytearray()
    for packet, count in zip(
        packets["packet"].to_pylist(), packets["entries"].to_pylist()
    ):
        planes = pa.decompress(
            packet, count * _ENTRY_DTYPE.itemsize, "zstd", asbytes=True
        )
        buffer += np.frombuffer(planes, np.uint8).reshape(-1, count).T.tobytes()
    return np.frombuffer(buffer, _ENTRY_DTYPE)


def _find_bucket_duplicates(packets: pa.Table) -> pa.Table:
    entries = _unpack(packets)
    is_duplicate = (
        entries["repeated"] | _mark_first_and_duplicates(entries["check"].copy())[1]
    )
    return pa.table({name: entries[name][is_duplicate] for name in ("doc_id", "tag")})
