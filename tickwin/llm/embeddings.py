"""Clusters near-duplicate embeddings using one HNSW index per shard.

Identical vectors are deduplicated into one weighted node. Nodes are hash-partitioned into shards,
which also spreads out dense clusters, and each shard builds a graph (see ``hnsw``). Every vector
then queries every shard: each task takes two shards and searches in both directions, so a pair has
two chances to be found but is counted once. The task first tunes its beam width against brute-force
search, then verifies candidates in double precision and emits only counts and a spanning forest.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tickwin.llm import arrays
from tickwin.llm.classes import label_components
from tickwin.llm.corpus import read_corpus_table
from tickwin.llm.hnsw import MAX_NEIGHBOURS, SmallWorld
from tickwin.operators.components import label_local_components
from tickwin.workspace import materialize, releasing_copies

# The graphs use single precision, so the candidate threshold is relaxed by this amount.
_ROUNDING_TOLERANCE = 1e-4

_VERIFY_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class SearchSettings:
    """Cosine similarity threshold, shard sizing and beam width tuning parameters.

    The beam must achieve a mean recall of ``recall`` on ``audit_queries`` sampled queries. It must
    also do so on as many synthetic probes, each at exactly the threshold similarity to a vector in
    the shard. The probes validate the beam when true matches are too rare to estimate recall.
    """

    threshold: float = 0.9
    shard_vectors: int = 25_000
    least_shards: int = 4
    first_beam: int = 16
    recall: float = 0.97
    audit_queries: int = 256


@releasing_copies
def embedding_classes(
    vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Cluster by ``embedding``, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Pairs below the threshold never match; a few above it may be missed. ``component_id`` is the
    minimum id in the connected component, and that row is marked as kept. A vector matches nothing
    if it is null, empty or all zeros, contains a null or non-finite value, or has a null id (in
    which case its component is null too). Vectors of different dimensions never match, duplicate
    rows do, and other columns are ignored.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    # Use two hashes, since a single 64-bit hash would have collisions across billions of vectors.
    hashes = [xxhash64(lit(seed), vector).alias(f"hash_{seed}") for seed in range(2)]
    hashed_vectors = vectors.select(
        col("vec_id").cast("long"),
        when(is_valid, struct(*hashes)).alias("digest"),
        vector.alias("vector"),
    )
    nodes = materialize(
        hashed_vectors.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("least_id"),
            count("*").alias("weight"),
            first("vector").alias("vector"),
        )
        .withColumn("node", monotonically_increasing_id()),
        "distinct-vectors",
    )
    clusters = label_components(
        hashed_vectors.drop("vector"),
        "vec_id",
        nodes,
        _find_similar_pairs(nodes, settings),
    )
    is_representative = col("vec_id").eqNullSafe(col("component_id"))
    return clusters.select(
        "vec_id", "n_links", "component_id", is_representative.alias("kept")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the ``embeddings`` table at cosine similarity 0.9 and flag the rows to keep."""
    return embedding_classes(read_corpus_table(spark, data_dir, "embeddings"))


def _find_similar_pairs(nodes: DataFrame, settings: SearchSettings) -> DataFrame:
    num_shards = max(settings.least_shards, -(-nodes.count() // settings.shard_vectors))
    graphs = (
        nodes.select(
            pmod("digest.hash_0", lit(num_shards)).cast("int").alias("shard"),
            col("digest.hash_1").alias("draw"),
            "node",
            "weight",
            "vector",
        )
        .repartitionById(num_shards, "shard")
        .groupBy("shard", size("vector"))
        .applyInArrow(
            _build_graph,
            "shard int, node long, weight long, vector array<double>, place long, links array<int>",
        )
    )
    low = least("shard", "other")
    high = greatest("shard", "other")
    return (
        materialize(graphs, "graphs")
        .withColumn("other", explode(sequence(lit(0), lit(num_shards - 1))))
        .withColumn("meeting", (high * (high + 1) / 2 + low).cast("int"))
        .repartitionById(num_shards * (num_shards + 1) // 2, "meeting")
        .groupBy("meeting", size("vector"))
        .applyInArrow(
            lambda table: _search_shard_pair(table, settings),
            "node long, root long, links long",
        )
    )


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Stack the vectors, scaling each by a power of two so squares do not overflow or underflow."""
    vectors = arrays.values_and_lengths(table["vector"])[0].reshape(len(table), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def _build_graph(shard: pa.Table) -> pa.Table:
    """Build a shard's graph and append each row's node index and neighbours, from layer 0 up."""
    shard = shard.sort_by("draw").drop_columns("draw")
    layers = SmallWorld.build(_l2_normalize(_to_scaled_matrix(shard))).layers
    node_indices = np.concatenate([np.arange(len(layer)) for layer in layers])
    neighbours = np.concatenate(layers)[np.argsort(node_indices, kind="stable")].ravel()
    adjacency_lists = arrays.build_list_array(
        neighbours,
        arrays.lengths_to_offsets(2 * MAX_NEIGHBOURS * np.bincount(node_indices)),
    )
    return shard.append_column("place", [np.arange(len(shard))]).append_column(
        "links", adjacency_lists
    )


def _load_graph(shard: pa.Table) -> SmallWorld:
    neighbours, lengths = arrays.values_and_lengths(shard["links"])
    levels = arrays.concat_ranges(0, lengths // (2 * MAX_NEIGHBOURS))
    adjacency = neighbours.reshape(len(levels), -1)
    return SmallWorld(
        _l2_normalize(_to_scaled_matrix(shard)),
        [adjacency[levels == n] for n in range(levels.max() + 1)],
    )


def _search_shard_pair(table: pa.Table, settings: SearchSettings) -> pa.Table:
    """Match vectors across two shards, or within one; return matched nodes' roots and degrees."""
    table = table.sort_by([("shard", "ascending"), ("place", "ascending")])
    vectors = _to_scaled_matrix(table)
    nodes = table["node"].to_numpy()
    weights = table["weight"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    roots = np.arange(len(table))
    degrees = np.zeros(len(table), np.int64)
    for pairs in _batch_candidates(_find_candidate_pairs(table, settings)):
        a, b = pairs
        similarities = np.vecdot(vectors[a], vectors[b]) / (norms[a] * norms[b])
        a, b = pairs[:, similarities >= settings.threshold]
        np.add.at(degrees, a, weights[b])
        np.add.at(degrees, b, weights[a])
        roots = label_local_components(len(table), roots[a], roots[b])[roots]
    return pa.table({"node": nodes, "root": nodes[roots], "links": degrees}).filter(
        degrees > 0
    )


def _batch_candidates(candidates: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffered = np.zeros((2, 0), np.int64)
    for pairs in candidates:
        buffered = np.hstack([buffered, pairs])
        while buffered.shape[1] >= _VERIFY_BATCH_SIZE:
            yield buffered[:, :_VERIFY_BATCH_SIZE]
            buffered = buffered[:, _VERIFY_BATCH_SIZE:]
    yield buffered


def _find_candidate_pairs(
    table: pa.Table, settings: SearchSettings
) -> Iterator[np.ndarray]:
    """Yield deduplicated pairs of row indices found by searching in either direction."""
    split = int(np.searchsorted(table["shard"].to_numpy(), table["shard"][-1].as_py()))
    shards = {0: table[:split], split: table[split:]}
    graphs = {offset: _load_graph(shard) for offset, shard in shards.items()}
    # Bitmap with one bit per pair. Pages are allocated lazily, so only those touched use memory.
    seen = np.zeros((len(shards[0]), len(shards[split]) // 8 + 1), np.uint8)
    for offset, graph in graphs.items():
        queries = graphs[split - offset].vectors
        beam_width = _tune_beam_width(graph, queries, settings)
        for query_ids, node_ids in graph.within(
            queries, settings.threshold - _ROUNDING_TOLERANCE, beam_width
        ):
            low, high = pairs = np.sort(
                [split - offset + query_ids, offset + node_ids], axis=0
            )
            byte_index = (low, (high - split) >> 3)
            bit_mask = (1 << ((high - split) & 7)).astype(np.uint8)
            yield pairs[
                :,
                (low < high)
                & (seen[byte_index] & bit_mask == 0)
                & _first_occurrence_mask(low, high),
            ]
            np.bitwise_or.at(seen, byte_index, bit_mask)


def _first_occurrence_mask(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Mark the first occurrence of each distinct pair."""
    is_first = np.zeros(len(low), bool)
    is_first[np.unique((low << 32) | high, return_index=True)[1]] = True
    return is_first


def _tune_beam_width(
    graph: SmallWorld, queries: np.ndarray, settings: SearchSettings
) -> int:
    """Double the beam width until it meets the recall target or covers the whole shard."""
    rng = np.random.default_rng(0)
    sampled_ids = rng.permutation(len(queries))[: settings.audit_queries]
    targets = graph.vectors[
        rng.integers(len(graph.vectors), size=settings.audit_queries)
    ]
    noise = rng.normal(size=targets.shape)
    orthogonal = _l2_normalize(noise - np.vecdot(noise, targets)[:, None] * targets)
    probes = _l2_normalize(
        settings.threshold * targets + (1 - settings.threshold**2) ** 0.5 * orthogonal
    )

    eval_queries = np.vstack([queries[sampled_ids], probes])
    min_similarity = settings.threshold - _ROUNDING_TOLERANCE
    is_true_match = eval_queries @ graph.vectors.T >= min_similarity
    if queries is graph.vectors:
        is_true_match[np.arange(len(sampled_ids)), sampled_ids] = False
    true_match_counts = is_true_match.sum(axis=1)
    query_groups = np.split(np.arange(len(eval_queries)), [len(sampled_ids)])
    eval_groups = [group[true_match_counts[group] > 0] for group in query_groups]

    def meets_recall_target(beam_width: int) -> bool:
        hits = np.zeros(len(eval_queries))
        for query_ids, node_ids in graph.within(
            eval_queries, min_similarity, beam_width
        ):
            np.add.at(hits, query_ids, is_true_match[query_ids, node_ids])
        return all(
            (hits[ids] / true_match_counts[ids]).sum() >= settings.recall * len(ids)
            for ids in eval_groups
        )

    beam_width = settings.first_beam
    while beam_width < len(graph.vectors) and not meets_recall_target(beam_width):
        beam_width *= 2
    return beam_width
