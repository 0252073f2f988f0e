"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

The join uses the recursive pivot partitioning in ``voronoi``. Unrelated texts are all at distance 1
from each other and from every pivot, so the triangle inequality cannot prune them. The recursion
therefore starts from regions with no links between them, rather than from the whole corpus:

1. Filter out documents that share too few shingles with the rest of the corpus to have a link.
2. Deduplicate identical shingle sets, so each is joined once as a weighted set.
3. Apply prefix filtering: linked sets must share one of their rarest shingles, so each connected
   component over those shingles forms a region.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    sort_array,
    struct,
)

from tickwin.llm import arrays
from tickwin.llm.classes import label_components
from tickwin.llm.corpus import select_id_and_text, read_corpus_table, exclude_documents
from tickwin.llm.region_join import JoinSettings
from tickwin.llm.repeats import find_duplicate_fingerprints
from tickwin.llm.voronoi import link_within_regions
from tickwin.llm.words import split_on_whitespace
from tickwin.operators.components import connected_components
from tickwin.operators.skew import join_lookup
from tickwin.workspace import materialize, releasing_copies

# Rough estimate, used only to size the buckets for counting shingles.
_BYTES_PER_WORD = 6

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@releasing_copies
def jaccard_classes(
    docs: DataFrame, shingle_words: int = 5, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and, if links are counted, ``n_links``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is a single shingle. Shingles are compared by 64-bit hash.
    ``component_id`` is the minimum id in the connected component, and ``n_links`` is the number of
    other rows linked directly.

    Returns one row per input row. Null and blank texts have no shingles or links, and rows with a
    null id have no links or component. Duplicate rows link to each other; rows that share only an
    id are each matched on their own text. Other columns are ignored.
    """
    profiles = materialize(
        _build_shingle_profiles(select_id_and_text(docs), shingle_words, settings),
        "shingle-sets",
    )
    sets = materialize(
        profiles.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("least_id"),
            count("*").alias("weight"),
            first("n_shingles").alias("size"),
            first("elements").alias("elements"),
        )
        .withColumn("node", monotonically_increasing_id()),
        "distinct-sets",
    )
    links = link_within_regions(
        sets.select("node", "size", "elements", "weight"),
        _closed_regions(sets, settings),
        settings,
    )
    doc_digests = profiles.select("doc_id", "n_shingles", "digest")
    clusters = label_components(doc_digests, "doc_id", sets, links)
    return clusters if settings.count_links else clusters.drop("n_links")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the minimum id in each cluster, preserving all columns."""
    clusters = jaccard_classes(docs, settings=JoinSettings(count_links=False))
    return exclude_documents(docs, clusters.filter("doc_id != component_id"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at 0.8 similarity over five-word shingles."""
    return jaccard_classes(read_corpus_table(spark, data_dir, "documents"))


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and their row indices."""
    words = split_on_whitespace(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    lengths = np.diff(words.offsets)

    # Zero-pad each text so that a short text yields a shingle that no longer text contains.
    starts = arrays.lengths_to_offsets(lengths + shingle_words)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[arrays.concat_ranges(starts[:-1], lengths)] = word_hashes[words.codes]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_words):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]

    counts = np.where(lengths > 0, np.maximum(lengths - shingle_words + 1, 1), 0)
    shingles = arrays.mix64(rolling_hashes[arrays.concat_ranges(starts[:-1], counts)])
    for doc_shingles in np.split(shingles, np.cumsum(counts)[:-1]):
        doc_shingles.sort()
    row_indices = arrays.parent_indices(counts)
    is_first = arrays.run_start_mask(shingles, row_indices)
    return shingles[is_first], row_indices[is_first]


def _build_shingle_profiles(
    docs: DataFrame, shingle_words: int, settings: JoinSettings
) -> DataFrame:
    """Return each document's shingle count, plus the shingle set and digest for join candidates."""

    def compute_fingerprints(
        texts: pa.Array,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shingles, row_indices = _shingle_sets(texts, shingle_words)
        return shingles, row_indices, np.zeros(len(row_indices), np.int32)

    def build_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches):
            shingles, row_indices = _shingle_sets(chunk["text"], shingle_words)
            sizes = np.bincount(row_indices, minlength=len(chunk))
            is_candidate = (
                100 * chunk["n_shared"].fill_null(0).to_numpy()
                >= settings.percent * sizes
            )
            candidate_shingles = shingles[is_candidate[row_indices]].view(np.int64)
            offsets = arrays.lengths_to_offsets(sizes * is_candidate)
            digests = [
                xxhash.xxh3_128_digest(doc_shingles) if len(doc_shingles) else None
                for doc_shingles in np.split(candidate_shingles, offsets[1:-1])
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": sizes,
                    "digest": pa.array(digests, pa.binary()),
                    "elements": arrays.build_list_array(candidate_shingles, offsets),
                }
            )

    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    shared_counts = (
        find_duplicate_fingerprints(
            docs, compute_fingerprints, total_bytes // _BYTES_PER_WORD
        )
        .groupBy("doc_id")
        .agg(count("*").alias("n_shared"))
    )
    return join_lookup(
        docs, materialize(shared_counts, "shared-counts"), ["doc_id"], "left"
    ).mapInArrow(
        build_profiles,
        "doc_id long, n_shingles long, digest binary, elements array<long>",
    )


@releasing_copies
def _closed_regions(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign each ``node`` a ``region`` by prefix filtering, so that no link crosses regions.

    Linked sets must overlap in at least ``percent`` of each set. With shingles globally ordered by
    ascending frequency, the first shingle they share is therefore followed in each set by at least
    ``min_overlap - 1`` others.
    """
    node_shingles = sets.select("node", "size", explode("elements").alias("shingle"))
    counts = materialize(
        node_shingles.groupBy("shingle").count().filter("count > 1"), "shingle-counts"
    )
    min_overlap = ceil(col("size") * settings.percent / 100)
    prefix_length = greatest(size("by_rarity") - min_overlap + 1, lit(0)).cast("int")
    prefixes = materialize(
        join_lookup(node_shingles, counts, ["shingle"])
        .repartition("node")
        .groupBy("node", "size")
        .agg(sort_array(collect_list(struct("count", "shingle"))).alias("by_rarity"))
        .select(
            "node",
            explode(F.slice("by_rarity.shingle", 1, prefix_length)).alias("shingle"),
        ),
        "prefixes",
    )
    hubs = materialize(
        prefixes.groupBy("shingle").agg(F.min("node").alias("b")), "hubs"
    )
    edges = join_lookup(prefixes, hubs, ["shingle"]).select(col("node").alias("a"), "b")
    return connected_components(edges).withColumnRenamed("component", "region")
