from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit, raise_error
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS
from tickwin.llm.corpus import tokenizer_file
from tickwin.llm.token_counts import (
    TokenLedger,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
    get_tokenizer_version,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
KEYS_SCHEMA = "source string, lang string, tokenizer_version string"
COUNTS_SCHEMA = f"{KEYS_SCHEMA}, n_docs int, n_tokens int, n_bytes int"


def run_token_counts(spark, rows, tokenizer_name=WORDS):
    docs = spark.createDataFrame(
        rows, "doc_id long, source string, lang string, text string"
    )
    return count_tokens(
        docs.withColumn("n_tokens", lit("other")), tokenizer_file(tokenizer_name)
    )


def expected_token_counts(rows, tokenizer_name=WORDS):
    path = tokenizer_file(tokenizer_name)
    totals_by_key = defaultdict(int)
    tokenizer = Tokenizer.from_file(path)
    version = get_tokenizer_version(path)
    for _, source, lang, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        totals_by_key[source, lang, version] += np.array(
            [1, len(ids), len((text or "").encode())]
        )
    return {(*key, *sums.tolist()) for key, sums in totals_by_key.items()}


def totals(ledger):
    return set(map(tuple, ledger.totals().collect()))


def test_incremental_totals_match_full_recount(spark, tmp_path):
    unchanged = [
        (i, ["web", None][i % 2], "en", text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    unchanged += [(None, "web", None, "twice"), (None, "web", None, "twice")]
    unchanged += [(9, "web", "en", "long text " * 100_000)]
    deleted = [(20, "spam", "en", "all of this source goes")]
    before = [(30, "web", "en", "a draft")]
    after = [(30, "books", "fr", "le texte final")]
    ledger = TokenLedger(spark, str(tmp_path))
    assert totals(ledger) == set()

    ledger.commit(
        build_insert_deltas(run_token_counts(spark, unchanged + deleted + before)),
        "load",
    )
    assert totals(ledger) == expected_token_counts(unchanged + deleted + before)
    ledger.commit(build_delete_deltas(run_token_counts(spark, deleted)), "takedown")
    ledger.commit(
        build_update_deltas(
            run_token_counts(spark, before), run_token_counts(spark, after, BYTES)
        ),
        "edit",
    )
    ledger.commit(build_insert_deltas(run_token_counts(spark, [])), "nothing")
    assert totals(ledger) == expected_token_counts(unchanged) | expected_token_counts(
        after, BYTES
    )


def test_commits_are_idempotent_out_of_order_and_after_crash(spark, tmp_path):
    counts = spark.createDataFrame([("web", "en", "v", 1, 10, None)], COUNTS_SCHEMA)
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.commit(build_delete_deltas(counts), 2)
    assert totals(ledger) == {("web", "en", "v", -1, -10, 0)}
    with pytest.raises(Exception, match="lost"):
        ledger.commit(
            build_insert_deltas(counts).withColumn(
                "n_docs", raise_error("lost").cast("long")
            ),
            1,
        )
    assert ledger.commit(build_insert_deltas(counts.union(counts)), 1)

    restarted_ledger = TokenLedger(spark, str(tmp_path))
    assert not restarted_ledger.commit(build_insert_deltas(counts), 1)
    assert not restarted_ledger.commit(build_delete_deltas(counts), 2)
    assert totals(restarted_ledger) == {("web", "en", "v", 1, 10, 0)}
    with pytest.raises(ValueError, match="batch id"):
        restarted_ledger.commit(build_insert_deltas(counts), "../elsewhere")


def test_rollup_distinguishes_subtotals_from_null_keys_per_tokenizer_version(
    spark, tmp_path
):
    rows = [
        ("a", "en", "v", 1, 1, 0),
        (None, "en", "v", 1, 2, 0),
        ("a", "en", "w", 1, 4, 0),
    ]
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.commit(build_insert_deltas(spark.createDataFrame(rows, COUNTS_SCHEMA)), 0)
    by_source = ledger.rollup().filter("tokenizer_version = 'v' AND all_langs")
    assert set(
        map(tuple, by_source.select("source", "all_sources", "n_tokens").collect())
    ) == {
        ("a", False, 1),
        (None, False, 2),
        (None, True, 3),
    }
