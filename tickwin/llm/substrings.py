"""Exact substring deduplication: use suffix arrays to remove text found in an earlier document.

Equal substrings fall in segments with equal anchors (see ``segments``), so partitioning segments by
anchor colocates all matches in one shard. Within a shard, ``suffixes`` sorts the suffixes, and a
long enough common prefix identifies duplicates. Several cases bypass the suffix sort:

- A segment with a unique anchor cannot match anything and is never shuffled.
- Later duplicates of a whole text or segment are removed outright; only the first is sorted. Each
  task also deduplicates its own segments map-side, so very frequent passages stay cheap.
- A skewed anchor with too many distinct segments for one shard is exploded into individual windows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    length,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    substring,
    unhex,
    when,
)

from tickwin.llm import arrays
from tickwin.llm.corpus import select_id_and_text, read_corpus_table, text_or_empty
from tickwin.llm.repeats import find_duplicate_fingerprints
from tickwin.llm.segments import (
    MAX_WINDOWS_PER_SEGMENT,
    Segments,
    find_segments,
    segment_bytes,
)
from tickwin.llm.spill import Spool, allocate
from tickwin.llm.suffixes import MEMORY_BYTES, descending_suffixes
from tickwin.operators.fence import add_optimizer_barrier
from tickwin.operators.skew import (
    apply_by_group_size,
    join_lookup,
    make_unique_column_name,
)
from tickwin.workspace import materialize, releasing_copies

SEGMENTS_PER_SHARD = 200_000

_SEGMENT_BATCH_SIZE = 20_000

# The hash distinguishes rows that share an id but have different texts.
_DOCUMENT_KEY = ("doc_id", "text_hash")
_SPAN_COLUMNS = (*_DOCUMENT_KEY, "start", "stop")
_SPAN_SCHEMA = "doc_id long, text_hash int, start int, stop int"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    shard_segments: int = SEGMENTS_PER_SHARD,
    memory_bytes: int = MEMORY_BYTES,
) -> DataFrame:
    """Return ``docs`` with ``removed_spans`` (``start``, ``stop``) and ``kept_bytes`` added.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes``-long substring that also
    occurs in a document with a smaller ``doc_id``. Spans are maximal, zero-based and half-open.
    With ``whole_characters``, the remaining bytes of a partially removed character are dropped too.
    Each array in a shard's suffix sort spills to disk once it exceeds ``memory_bytes``.

    All rows are preserved, and null text is treated as empty. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching. Existing
    columns with the two output names are overwritten; all other columns pass through.
    """
    if min_bytes < 8:
        raise ValueError("a repeat must be at least 8 bytes long")
    texts = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .withColumn("text_hash", F.hash("text"))
    )
    spans = _repeated_spans(texts, min_bytes, shard_segments, memory_bytes)
    hash_col = make_unique_column_name("text_hash", docs)
    bounds_col = make_unique_column_name("bounds", docs)
    spans_by_doc = spans.toDF("doc_id", hash_col, bounds_col)

    @arrow_udf("spans array<struct<start: int, stop: int>>, kept binary")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        yield from (_remove_spans(*batch, whole_characters) for batch in batches)
        arrays.release_memory()

    keyed_docs = docs.withColumn(hash_col, F.hash(text_or_empty()))
    result = remove_spans_udf(text_or_empty(), bounds_col)
    new_columns = {"removed_spans": result["spans"], "kept_bytes": result["kept"]}
    joined = join_lookup(keyed_docs, spans_by_doc, ("doc_id", hash_col), "left")
    # Without the barrier, a filter on the new columns would evaluate the UDF twice per text.
    return add_optimizer_barrier(
        joined.withColumns(new_columns).drop(hash_col, bounds_col), *new_columns
    )


def strip_repeats(docs: DataFrame) -> DataFrame:
    """Remove duplicate spans from ``text`` and drop documents whose text is removed entirely.

    Partially removed characters are dropped in full, and ``n_chars`` is recomputed.
    """
    remaining_text = when(col("text").isNotNull(), col("kept_bytes").cast("string"))
    stripped = (
        remove_repeats(docs, whole_characters=True)
        .withColumn("text", remaining_text)
        .filter((size("removed_spans") == 0) | (col("text") != ""))
        .withColumn("n_chars", length("text").cast("long"))
    )
    return stripped.select(*[f"`{name}`" for name in docs.columns])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats on duplicate spans (50+ bytes) and a hash of the remaining text."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


@releasing_copies
def _repeated_spans(
    texts: DataFrame, window: int, shard_segments: int, memory_bytes: int
) -> DataFrame:
    """Return the packed ``bounds`` of the spans to remove, for each document that has any."""
    full_span = lit(0).alias("start"), octet_length("text").alias("stop")
    digests = texts.select(
        *_DOCUMENT_KEY, *full_span, unhex(sha2("text", 256)).alias("content")
    )
    digests = materialize(digests.filter(col("stop") >= window), "digests")
    duplicate_docs = materialize(_find_duplicate_content_spans(digests), "copies")
    deduplicated_texts = join_lookup(
        texts, duplicate_docs.select(*_DOCUMENT_KEY), _DOCUMENT_KEY, "left_anti"
    )

    total_bytes = digests.agg(F.sum("stop")).first()[0] or 0
    candidates = materialize(
        _find_candidate_segments(deduplicated_texts, window, total_bytes),
        "wanted-segments",
    )
    extracted = join_lookup(texts, candidates, ["doc_id"]).mapInArrow(
        lambda batches: _extract_deduplicated_segments(batches, window),
        f"{_SPAN_SCHEMA}, anchor long, content binary",
    )
    extracted = materialize(extracted, "segments")
    duplicate_spans = extracted.filter("anchor IS NULL")
    pending_segments = extracted.filter("anchor IS NOT NULL")
    n_shards = 1 + pending_segments.count() // shard_segments

    def match_by_suffix_array(segments: DataFrame) -> DataFrame:
        return (
            segments.repartition(n_shards, "anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(
                lambda batches: _search_shard(batches, window, memory_bytes),
                _SPAN_SCHEMA,
            )
        )

    match_by_window = partial(_find_duplicate_windows, window=window)
    matched = apply_by_group_size(
        pending_segments,
        ["anchor"],
        shard_segments,
        match_by_suffix_array,
        match_by_window,
    )
    return _bounds_by_document(
        duplicate_docs.unionByName(duplicate_spans.select(*_SPAN_COLUMNS)).unionByName(
            matched
        )
    )


def _find_duplicate_content_spans(spans: DataFrame) -> DataFrame:
    """Return the spans whose ``content`` also occurs in a document with a smaller id."""
    id_aggs = F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    first_occurrences = (
        spans.groupBy("content")
        .agg(*id_aggs)
        .filter("first_id < last_id")
        .drop("last_id")
    )
    joined = join_lookup(
        spans, materialize(first_occurrences, "first-copies"), ["content"]
    )
    return joined.filter("doc_id > first_id").select(*_SPAN_COLUMNS)


def _find_duplicate_windows(segments: DataFrame, window: int) -> DataFrame:
    shift = col("shift")
    substrings = segments.withColumn(
        "shift", explode(sequence(lit(0), length("content") - window))
    ).select(
        *_DOCUMENT_KEY,
        (col("start") + shift).alias("start"),
        (col("start") + shift + window).alias("stop"),
        substring("content", shift + 1, window).alias("content"),
    )
    return _find_duplicate_content_spans(substrings)


def _find_candidate_segments(
    texts: DataFrame, window: int, total_bytes: int
) -> DataFrame:
    """Return, per ``doc_id``, the index ranges (``bounds``) of segments with non-unique anchors."""

    def extract_anchors(chunk: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        segments = find_segments(chunk, window)
        return segments.anchor, segments.row, segments.number

    duplicate_anchors = find_duplicate_fingerprints(
        texts, extract_anchors, 5 * total_bytes // window
    )
    index_ranges = duplicate_anchors.selectExpr(
        "doc_id", "0 AS text_hash", "tag AS start", "tag + 1 AS stop"
    )
    return _bounds_by_document(index_ranges).drop("text_hash")


def _extract_deduplicated_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate segments, emitting duplicates as spans with null anchor and content."""
    for segments in _extract_candidate_segments(batches, window):
        first_occurrences, duplicate_spans = _split_duplicates(segments)
        yield first_occurrences
        for name in ("anchor", "content"):
            duplicate_spans = duplicate_spans.append_column(
                name, pa.nulls(len(duplicate_spans), first_occurrences[name].type)
            )
        yield duplicate_spans


def _extract_candidate_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_text_chunks(batches):
        segments = find_segments(chunk["text"], window)
        rows, bounds = _unpack_bounds(chunk["bounds"])
        boundaries = ((rows[:, None] << 32) + bounds).ravel()
        is_candidate = (
            np.searchsorted(boundaries, (segments.row << 32) + segments.number, "right")
            % 2
            == 1
        )
        segments = Segments(*(column[is_candidate] for column in segments))
        doc_keys = (chunk[name].to_numpy()[segments.row] for name in _DOCUMENT_KEY)
        yield (
            _make_span_batch(
                *doc_keys, segments.start, segments.start + segments.length
            )
            .append_column("anchor", pa.array(segments.anchor.view(np.int64)))
            .append_column("content", segment_bytes(chunk["text"], segments))
        )


def _split_duplicates(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the segments with the smallest id per content, and the merged spans of the rest."""
    contents = segments["content"].dictionary_encode()
    codes = contents.indices.to_numpy()
    ids = segments["doc_id"].to_numpy()
    min_ids = np.full(len(contents.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, codes, ids)
    return segments.filter(ids == min_ids[codes]), _merge_spans(
        segments.filter(ids > min_ids[codes])
    )


def _search_shard(
    batches: Iterator[pa.RecordBatch], window: int, memory_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans to remove from a shard's segments. Input must be sorted by anchor."""
    shard = _Shard(window, memory_bytes)
    for batch in arrays.rebatch_by_key(batches, "anchor"):
        segments, duplicate_spans = _split_duplicates(batch)
        yield duplicate_spans
        shard.add(
            segments.filter(
                _has_multiple_documents(
                    segments["anchor"].to_numpy(), segments["doc_id"].to_numpy()
                )
            )
        )
    arrays.release_memory()
    yield from shard.repeated_spans()
    del shard
    arrays.release_memory()


class _Shard:
    """Distinct segment contents concatenated into one text, with an index of their occurrences."""

    def __init__(self, window: int, memory_bytes: int):
        self._window = window
        self._memory_bytes = memory_bytes
        self._text = Spool(np.uint8, memory_bytes)
        self._content_at = Spool(np.int32, memory_bytes)
        self._contents = Spool(np.int64, memory_bytes, (3,))
        self._occurrences = Spool(np.int64, memory_bytes, (4,))

    def add(self, segments: pa.RecordBatch) -> None:
        """Append segments. Segments with equal content must have the same ``doc_id``."""
        encoded = segments["content"].dictionary_encode()
        codes = encoded.indices.to_numpy()
        base_index = len(self._contents)
        data, offsets = arrays.bytes_and_offsets(encoded.dictionary)
        ids, hashes, starts, _ = (segments[name].to_numpy() for name in _SPAN_COLUMNS)
        content_doc_ids = np.zeros(len(encoded.dictionary), np.int64)
        content_doc_ids[codes] = ids
        offsets += len(self._text)
        self._occurrences.append(
            np.column_stack([ids, hashes, starts, base_index + codes])
        )
        self._contents.append(
            np.column_stack([content_doc_ids, offsets[:-1], offsets[1:]])
        )
        self._content_at.append(base_index + arrays.parent_indices(np.diff(offsets)))
        self._text.append(data)

    def repeated_spans(self) -> Iterator[pa.RecordBatch]:
        duplicate_mask = self._repeated_windows()
        occurrences = self._occurrences.values
        for batch in np.array_split(
            occurrences, 1 + len(occurrences) // _SEGMENT_BATCH_SIZE
        ):
            row, shift = np.nonzero(duplicate_mask[batch[:, 3]])
            ids, hashes, starts, _ = batch[row].T
            yield _merge_spans(
                _make_span_batch(
                    ids, hashes, starts + shift, starts + shift + self._window
                )
            )

    def _repeated_windows(self) -> np.ndarray:
        """Return a mask, per content, of the windows that also occur under a smaller ``doc_id``."""
        contents = self._contents.values
        duplicate_mask = allocate(
            (len(contents), MAX_WINDOWS_PER_SEGMENT), bool, self._memory_bytes
        )
        for positions, group_ids in _group_equal_substrings(
            self._text, self._window, self._memory_bytes
        ):
            content_idx = self._content_at.values[positions]
            in_bounds = positions + self._window <= contents[content_idx, 2]
            positions = positions[in_bounds]
            group_ids = group_ids[in_bounds]
            content_idx = content_idx[in_bounds]
            ids, starts, _ = contents[content_idx].T
            is_duplicate = ids > _reduce_per_run(np.minimum, group_ids, ids)
            duplicate_mask[
                content_idx[is_duplicate], (positions - starts)[is_duplicate]
            ] = True
        return duplicate_mask


def _group_equal_substrings(
    text: Spool, window: int, memory_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (positions, group ids) blocks. Equal substrings share a group id and a block."""

    def assign_group_ids() -> Iterator[pa.RecordBatch]:
        last_group_id = 0
        for positions, lcp in descending_suffixes(text, window, memory_bytes):
            group_ids = last_group_id + np.cumsum(lcp < window)
            last_group_id = group_ids[-1]
            yield pa.record_batch({"position": positions, "string": group_ids})

    for block in arrays.rebatch_by_key(assign_group_ids(), "string"):
        yield block["position"].to_numpy(), block["string"].to_numpy()


def _reduce_per_run(
    reducer: np.ufunc, keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return, for each row, the reduced value (min or max) of its run of equal keys."""
    is_run_start = arrays.run_start_mask(keys)
    return reducer.reduceat(values, np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]


def _has_multiple_documents(anchors: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return _reduce_per_run(np.minimum, anchors, ids) < _reduce_per_run(
        np.maximum, anchors, ids
    )


def _make_span_batch(
    ids: np.ndarray, *hashes_starts_stops: np.ndarray
) -> pa.RecordBatch:
    columns = [ids, *(column.astype(np.int32) for column in hashes_starts_stops)]
    return pa.record_batch(dict(zip(_SPAN_COLUMNS, columns)))


def _merge_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping and adjacent spans within each document and return them sorted."""
    ids, hashes, starts, stops = (spans[name].to_numpy() for name in _SPAN_COLUMNS)
    order = np.lexsort((starts, hashes, ids))
    ids = ids[order]
    hashes = hashes[order]
    starts = starts[order]
    stops = stops[order]
    # Offset each document past the previous one so a single running maximum covers all of them.
    doc_offsets = np.cumsum(arrays.run_start_mask(ids, hashes)) << 32
    max_stops = np.maximum.accumulate(doc_offsets + stops)
    is_start = np.ones(len(ids), bool)
    is_start[1:] = (doc_offsets + starts)[1:] > max_stops[:-1]
    return _make_span_batch(
        ids[is_start],
        hashes[is_start],
        starts[is_start],
        (max_stops - doc_offsets)[np.roll(is_start, -1)],
    )


def _bounds_by_document(spans: DataFrame) -> DataFrame:
    """Return one row per document, with its merged spans packed into ``bounds`` as int32 pairs."""

    def pack_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_merge_spans, arrays.rebatch_by_key(batches, "doc_id")):
            ids, hashes, starts, stops = (
                batch[name].to_numpy() for name in _SPAN_COLUMNS
            )
            first_rows = np.flatnonzero(arrays.run_start_mask(ids, hashes))
            pairs = np.column_stack([starts, stops])
            offsets = 8 * np.append(first_rows, len(ids))
            bounds = arrays.build_string_array(pairs.ravel(), offsets, pa.binary())
            yield batch.select(_DOCUMENT_KEY).take(first_rows).append_column(
                "bounds", bounds
            )

    return (
        spans.repartition("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(pack_bounds, "doc_id long, text_hash int, bounds binary")
    )


def _unpack_bounds(bounds: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``bounds`` into each span's row index and its (start, stop) pair."""
    data, offsets = arrays.bytes_and_offsets(bounds.fill_null(b""))
    return arrays.parent_indices(np.diff(offsets) // 8), data.view(np.int32).reshape(
        -1, 2
    )


def _remove_spans(
    texts: pa.Array, bounds: pa.Array, whole_characters: bool
) -> pa.Array:
    data, offsets = arrays.bytes_and_offsets(texts)
    rows, spans = _unpack_bounds(bounds)
    boundaries = np.concatenate(
        [[0], (offsets[rows, None] + spans).ravel(), [len(data)]]
    )
    kept_bytes = data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    cumulative_removed = arrays.lengths_to_offsets(spans[:, 1] - spans[:, 0])[
        span_offsets
    ]
    pairs = pa.StructArray.from_arrays(list(spans.T), ["start", "stop"])
    remaining_texts = arrays.build_string_array(
        kept_bytes, offsets - cumulative_removed, pa.binary()
    )
    if whole_characters:
        remaining_texts = pa.array(
            (text.as_py().decode(errors="ignore") for text in remaining_texts),
            pa.binary(),
        )
    removed_spans = arrays.build_list_array(pairs, span_offsets)
    return pa.StructArray.from_arrays(
        [removed_spans, remaining_texts], ["spans", "kept"]
    )
