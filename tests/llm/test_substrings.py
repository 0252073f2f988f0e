import hashlib
import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    replace_random_words,
    random_text,
)
from tickwin.llm.corpus import read_corpus_table
from tickwin.llm.substrings import remove_repeats, repeated_passages, strip_repeats


def brute_force(rows, window=50):
    """Yield the document ID, removed spans and retained bytes for each row."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for offset in range(len(data) - window + 1):
            first_doc_ids.setdefault(data[offset : offset + window], doc_id)
    for doc_id, data in rows:
        removed_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[offset : offset + window]] < doc_id
            ):
                removed_mask[offset : offset + window] = b"\1" * window
        spans = tuple(match.span() for match in re.finditer(b"\1+", removed_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )


def collect_results(df):
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in df.collect()
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    base_text = random_text(rng, 200)
    digits = "".join(rng.choices("0123456789", k=200))
    texts = [
        replace_random_words(rng, base_text, rng.randint(0, 12)) for _ in range(25)
    ]
    texts += [
        f"{random_text(rng, 9)} {base_text[100:170]} {random_text(rng, 9)}"
        for _ in range(20)
    ]
    texts += [
        digits,
        f"<{digits[:49]}>",
        f"[{digits[60:110]}]",
        digits[:30],
        digits[30:60],
    ]
    texts += ["".join(rng.choices("ab", weights=(30, 1), k=400)) for _ in range(6)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "é" * 40 + "è",
        "x" + "é" * 41,
        "z" * 49,
        "z" * 49,
    ]
    rng.shuffle(texts)
    duplicate_id_rows = [
        (900, "q" * 60),
        (900, "q" * 60),
        (900, base_text),
        (None, base_text),
        (None, "r" * 60),
    ]
    return [*enumerate(texts, start=-3), *duplicate_id_rows, (901, "r" * 60)]


@pytest.mark.parametrize(
    "options",
    [{}, {"shard_segments": 12, "memory_bytes": 3_000}, {"min_bytes": 9}],
    ids=["defaults", "many shards on disk and crowded anchors", "short repeats"],
)
def test_matches_brute_force(spark, rows, options):
    result = remove_repeats(make_documents_df(spark, rows), **options)
    assert collect_results(result) == Counter(
        brute_force(rows, options.get("min_bytes", 50))
    )
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "removed_spans",
        "kept_bytes",
    ]


def test_very_long_texts(spark):
    long_text = random_text(random.Random(7), 100_000)
    rows = [
        (1, long_text),
        (2, f"<{long_text}>"),
        (3, "a" * 300_000),
        (4, "b" + "a" * 200_000),
    ]
    assert collect_by_id(
        remove_repeats(make_documents_df(spark, rows)), "kept_bytes"
    ) == {
        1: (long_text.encode(),),
        2: (b"<>",),
        3: (b"a" * 300_000,),
        4: (b"b",),
    }


def test_strip_repeats_respects_character_boundaries_and_drops_emptied_documents(spark):
    rows = [
        (1, "é" * 30 + "è", 31),
        (2, "é" * 31 + "!", 32),
        (3, "é" * 30, 30),
        (4, None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    assert sorted(map(tuple, strip_repeats(docs).collect())) == [
        rows[0],
        (2, "!", 1),
        rows[3],
    ]


def test_empty_table(spark):
    assert remove_repeats(make_documents_df(spark, [])).count() == 0


def test_query_on_sample_tables(spark, small_tables):
    rows = (
        read_corpus_table(spark, small_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {}
    for doc_id, spans, kept_bytes in brute_force(rows):
        removed_count = sum(stop - start for start, stop in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected[doc_id] = (
            len(kept_bytes) + removed_count,
            removed_count,
            len(spans),
            digest,
        )
    result = repeated_passages(spark, small_tables)
    assert collect_by_id(result, *result.columns[1:]) == expected
