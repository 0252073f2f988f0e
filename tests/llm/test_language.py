import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, count_if, expr, when

from tests.llm.corpora import collect_by_id, make_documents_df, random_text
from tickwin.llm.corpus import assign_fold, read_corpus_table
from tickwin.llm.language import (
    document_languages,
    fit_language_filters,
    identify_languages,
)

# Synthetic languages, too many to fit in a single-byte bitmask.
ALPHABETS = dict(
    zip("abcdefghij", "abc bcd def ghi jkl mno pqr stu αβγ 梦見る".split())
)


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(14)
    rows = [
        (lang, random_text(rng, 400, alphabet)) for lang, alphabet in ALPHABETS.items()
    ]
    rows += [
        ("a", random_text(rng, 4_000, "abc")),
        ("a", "ghi"),
        ("a", None),
        ("k", "12"),
        (None, "xyz"),
    ]
    return make_labelled_df(spark, rows)


def test_identifies_languages_including_edge_cases_and_ties(spark, training):
    rng = random.Random(15)
    texts = [random_text(rng, 30, alphabet).upper() for alphabet in ALPHABETS.values()]
    texts += [None, "", " 12 ?! 🙂 ́", "xyz", "ghi", "1 " * 200_000 + "(mno)"]
    filters = fit_language_filters(training)
    predictions_df = identify_languages(
        make_documents_df(spark, enumerate(texts)), filters
    )
    predictions = [
        pred
        for _, pred in sorted(
            collect_by_id(predictions_df, "lang_pred", "score").items()
        )
    ]
    assert [lang for lang, _ in predictions] == [
        *ALPHABETS,
        "und",
        "und",
        "und",
        "a",
        "d",
        "f",
    ]
    assert all(score > 0.9 for _, score in predictions[:10] + predictions[-2:])
    assert all(score == 0 for _, score in predictions[10:14])


def test_scores_correct_for_false_positives_of_saturated_filter(spark):
    rng = random.Random(16)
    rows = [
        ("wide", random_text(rng, 3_000, "abcdefgh")),
        ("narrow", random_text(rng, 300, "xy")),
    ]
    filters = fit_language_filters(make_labelled_df(spark, rows), slot_bits=13)
    assert filters.false_positive_rates[0] > 0.5
    unknown_text = random_text(rng, 2_000, "".join(map(chr, range(0x4E00, 0x5E00))))
    unknown_pred, mixed_pred = filters.identify(
        pa.array([unknown_text, f"{unknown_text} {random_text(rng, 600, 'xy')}"])
    )
    assert unknown_pred["score"].as_py() < 0.05
    assert mixed_pred["lang_pred"].as_py() == "narrow"
    assert np.isclose(mixed_pred["score"].as_py(), 600 / 2_600, atol=0.03)


def test_handles_empty_training_set_and_empty_input(spark, training):
    filters = fit_language_filters(training.limit(0))
    predictions_df = identify_languages(
        make_documents_df(spark, [(None, "abc"), (None, "abc")]), filters
    )
    assert [(row.lang_pred, row.score) for row in predictions_df.collect()] == [
        ("und", 0.0)
    ] * 2
    assert identify_languages(make_documents_df(spark, []), filters).count() == 0


def test_held_out_accuracy_without_label_leakage(spark, medium_tables, tmp_path):
    docs = read_corpus_table(spark, medium_tables, "documents")
    masked_df = docs.withColumn(
        "lang", when(assign_fold(3) == 1, "hidden").otherwise(col("lang"))
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions_df = (
        document_languages(spark, str(tmp_path)).filter("held_out").join(docs, "doc_id")
    )
    n_total, n_correct = predictions_df.agg(
        count("*"), count_if(expr("lang_pred = lang"))
    ).first()
    assert n_total > 300 and n_correct / n_total >= 0.97
