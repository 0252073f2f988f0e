from collections import Counter

import numpy as np
from pyspark.sql.functions import lit

from tests.llm.corpora import collect_by_id, expected_component_ids
from tickwin.llm.corpus import read_corpus_table
from tickwin.llm.embeddings import (
    SearchSettings,
    embedding_classes,
    embedding_duplicates,
)

NAN, INF = float("nan"), float("inf")


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    return df.withColumns(dict.fromkeys(("vector", "digest", "kept"), lit("other")))


def brute_force(ids, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(ids), dtype=bool)
    labels = expected_component_ids(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(np.triu(adjacency))]
    )
    return {
        i: (degree, labels[i], labels[i] == i)
        for i, degree in zip(ids, adjacency.sum(axis=1))
    }


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(12)
    bases = np.linalg.qr(rng.normal(size=(3_000, 48, 2)))[0]
    cosines = np.where(np.arange(3_000) % 2, 0.9 + 1e-9, 0.9 - 1e-9)[:, None]
    neighbors = cosines * bases[..., 0] + np.sqrt(1 - cosines**2) * bases[..., 1]
    rows = enumerate(np.vstack([bases[..., 0], 5 * neighbors]).tolist())
    settings = SearchSettings(least_shards=2, first_beam=1)
    degrees = collect_by_id(
        embedding_classes(make_embeddings_df(spark, rows), settings), "n_links"
    )
    assert not any(degrees[i][0] for i in range(0, 6_000, 2))
    assert np.mean([degrees[i][0] for i in range(1, 6_000, 2)]) >= 0.97


def test_handles_chain_and_cluster_larger_than_beam_width(spark):
    rng = np.random.default_rng(13)
    cluster = rng.normal(size=16) + 0.1 * rng.normal(size=(600, 16))
    angles = 0.4 * np.arange(12)[:, None]
    chain = np.cos(angles) * np.eye(16)[0] + np.sin(angles) * np.eye(16)[1]
    vectors = np.vstack([cluster, cluster[:50], chain, rng.normal(size=(500, 16))])
    clusters_df = embedding_classes(
        make_embeddings_df(spark, enumerate(vectors.tolist()))
    )
    assert collect_by_id(clusters_df, *clusters_df.columns[1:]) == brute_force(
        range(len(vectors)), vectors
    )


def test_handles_edge_case_vectors_and_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, INF],
        [-INF, 1.0],
    ]
    rows = [
        *enumerate(2 * invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0] * 3),
    ]
    rows += [(23, [-1.0]), (23, [-1.0]), (24, [-2.0]), (25, [3.0]), (None, [1.0, 1.0])]
    expected = [(i, 0, i, True) for i in [*range(14), 22, 25]]
    expected += [(20, 1, 20, True), (21, 1, 20, False), (None, 0, None, True)]
    expected += [(23, 2, 23, True), (23, 2, 23, True), (24, 2, 23, False)]
    clusters_df = embedding_classes(make_embeddings_df(spark, rows))
    assert Counter(map(tuple, clusters_df.collect())) == Counter(expected)


def test_empty_table(spark):
    assert embedding_classes(make_embeddings_df(spark, [])).count() == 0


def test_query_on_sample_tables(spark, large_tables):
    rows = read_corpus_table(spark, large_tables, "embeddings").collect()
    expected = brute_force(
        [row.vec_id for row in rows], np.array([row.embedding for row in rows])
    )
    clusters_df = embedding_duplicates(spark, large_tables)
    assert collect_by_id(clusters_df, *clusters_df.columns[1:]) == expected
