import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    replace_random_words,
    expected_component_ids,
    random_text,
)
from tickwin.llm.corpus import read_corpus_table
from tickwin.llm.jaccard import jaccard_classes, near_duplicate_classes
from tickwin.llm.region_join import JoinSettings, iter_leaf_blocks

COLUMNS = ("n_shingles", "component_id", "n_links")


def brute_force(rows):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if (overlap := len(x & y)) and 100 * overlap >= 80 * (len(x) + len(y) - overlap)
    ]
    labels = expected_component_ids(shingles, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return {
        node: (len(shingles[node]), labels[node], degrees[node]) for node in shingles
    }


@pytest.fixture(scope="module")
def crowded_rows():
    """Return near duplicates around the threshold, a chain of successive edits, and edge cases."""
    rng = random.Random(2)
    base = random_text(rng, 120)
    texts = [replace_random_words(rng, base, rng.randint(0, 3)) for _ in range(60)]
    for _ in range(30):
        texts.append(replace_random_words(rng, texts[-1], 2))
    words = random_text(rng, 14).split()
    texts += [" ".join(words[:length]) for length in (14, 12, 9)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
    ]
    texts += [random_text(rng, 50) for _ in range(10)]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-5))


@pytest.mark.parametrize("leaf_sets", [2_000, 16])
def test_edge_counts_and_clusters_match_brute_force(spark, crowded_rows, leaf_sets):
    settings = JoinSettings(leaf_sets=leaf_sets)
    clusters_df = jaccard_classes(
        make_documents_df(spark, crowded_rows), settings=settings
    )
    assert collect_by_id(clusters_df, *COLUMNS) == brute_force(crowded_rows)


def test_skipping_connected_pairs_preserves_clusters(spark, crowded_rows):
    settings = JoinSettings(count_links=False, leaf_sets=24)
    clusters_df = jaccard_classes(
        make_documents_df(spark, crowded_rows), settings=settings
    )
    expected = {doc_id: row[:2] for doc_id, row in brute_force(crowded_rows).items()}
    assert collect_by_id(clusters_df, *COLUMNS[:2]) == expected


def test_splits_dense_cluster_from_document_just_below_threshold(spark):
    rng = random.Random(21)
    base = random_text(rng, 104)
    rows = list(
        enumerate(
            [*(f"{base} {n}" for n in range(60)), f"{base} {random_text(rng, 26)}"]
        )
    )
    settings = JoinSettings(count_links=False, leaf_sets=12)
    clusters_df = jaccard_classes(make_documents_df(spark, rows), settings=settings)
    assert Counter(collect_by_id(clusters_df, "component_id").values()) == {
        (0,): 60,
        (60,): 1,
    }


def test_windows_prune_most_chain_pairs_without_losing_matches():
    indices = np.arange(900)
    sets = pa.array([np.arange(start, start + 45) for start in indices])
    pair_counts = Counter(
        (min(a, b), max(a, b))
        for left, right in iter_leaf_blocks(
            sets, (indices, indices), JoinSettings(pivots=16)
        )
        for a in left
        for b in right
        if left is not right or a < b
    )
    assert max(pair_counts.values()) == 1 and len(pair_counts) < 900 * 899 / 2 / 3
    assert all((a, a + step) in pair_counts for a in range(895) for step in range(1, 6))


def test_handles_duplicate_rows_null_ids_and_long_texts(spark):
    long_text = " ".join(map(str, range(200_000)))
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (1, "b"),
        (5, long_text),
        (4, long_text + " more"),
    ]
    assert Counter(
        map(tuple, jaccard_classes(make_documents_df(spark, rows)).collect())
    ) == {
        (1, 1, 1, 1): 2,
        (None, 1, None, 0): 1,
        (1, 1, 1, 0): 1,
        (5, 199_996, 4, 1): 1,
        (4, 199_997, 4, 1): 1,
    }


def test_empty_table(spark):
    assert jaccard_classes(make_documents_df(spark, [])).count() == 0


def test_query_on_sample_tables(spark, small_tables):
    rows = (
        read_corpus_table(spark, small_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_by_id(
        near_duplicate_classes(spark, small_tables), *COLUMNS
    ) == brute_force(rows)
