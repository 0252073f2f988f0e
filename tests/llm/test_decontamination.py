import hashlib
import math
import random
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    replace_random_words,
    random_text,
)
from tickwin.llm.corpus import read_corpus_table
from tickwin.llm.decontamination import benchmark_contamination, find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def extract_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def extract_windows(text):
    words = extract_words(text)
    return [tuple(words[i : i + 10]) for i in range(max(len(words) - 9, bool(words)))]


def brute_force(text, items, percent):
    words = extract_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        for window in extract_windows(item_text):
            n = min(3, len(window))
            offsets = range(len(window) - n + 1)
            for start in range(len(words) - len(window) + 1):
                candidate = tuple(words[start : start + len(window)])
                ngram_matches = sum(
                    candidate[o : o + n] == window[o : o + n] for o in offsets
                )
                if ngram_matches >= math.ceil(len(offsets) * percent / 100):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("percent", [100, 60])
def test_matches_brute_force(spark, percent):
    rng = random.Random(1)
    long_text = random_text(rng, 25)
    two_letter_text = " ".join(rng.choices("ab", k=14))
    items = [
        (1, long_text),
        (1, long_text),
        (2, two_letter_text),
        (10, "X"),
        (3, "É é"),
        (4, None),
        (5, "?"),
    ]
    items += [
        (6, "same " * 12),
        (None, "no id here"),
        (7, " ".join(long_text.split()[:10])),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        long_text.upper(),
        long_text.replace(" ", ",\n"),
        "é é",
        "with no id here",
    ]
    texts += [
        f"{random_text(rng, 5)} {replace_random_words(rng, long_text, n)} {random_text(rng, 5)}"
        for n in range(6)
    ]
    texts += [" ".join(rng.choices("ab", k=400)) for _ in range(5)]
    texts += [" ".join(long_text.split()[:9]), " ".join(long_text.split()[-10:])]
    result_df = find_contamination(
        make_documents_df(spark, enumerate(texts)),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
        containment_percent=percent,
    )
    expected = {i: brute_force(text, items, percent) for i, text in enumerate(texts)}
    assert collect_by_id(result_df, "n_words", "hit_words", "item_ids") == expected


def test_handles_duplicate_rows_null_ids_and_long_text(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "b a"),
        (None, "a b"),
        (2, "w " * 300_000 + "a b"),
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows),
        spark.createDataFrame([(9, "a b")], BENCHMARK_SCHEMA),
    )
    assert sorted(map(tuple, result_df.collect()), key=str) == [
        (1, 2, [0, 1], [9]),
        (1, 2, [], []),
        (2, 300_002, [300_000, 300_001], [9]),
        (None, 2, [0, 1], [9]),
    ]


def test_empty_tables(spark):
    benchmark_df = spark.createDataFrame([(9, "a b")], BENCHMARK_SCHEMA)
    assert find_contamination(make_documents_df(spark, []), benchmark_df).count() == 0
    result_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]), benchmark_df.limit(0)
    )
    assert list(map(tuple, result_df.collect())) == [(1, 2, [], [])]


def test_query_on_sample_tables(spark, medium_tables):
    ids_by_window = {}
    for item in read_corpus_table(spark, medium_tables, "benchmark").collect():
        for window in extract_windows(item.text):
            ids_by_window.setdefault(window, set()).add(str(item.item_id))
    lengths = set(map(len, ids_by_window))
    expected = {}
    for doc in read_corpus_table(spark, medium_tables, "documents").collect():
        words, hit_positions, matched_ids = extract_words(doc.text), set(), set()
        for start, length in (
            (i, n) for n in lengths for i in range(len(words) - n + 1)
        ):
            if item_ids := ids_by_window.get(tuple(words[start : start + length])):
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids
        digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        expected[doc.doc_id] = (
            len(words),
            len(hit_positions),
            len(matched_ids),
            digest,
            bool(hit_positions),
        )
    result_df = benchmark_contamination(spark, medium_tables)
    assert collect_by_id(result_df, *result_df.columns[1:]) == expected
    assert any(row[-1] for row in expected.values())
