import random

import pyarrow as pa
from pyspark.sql.functions import col, when

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
)
from tickwin.llm.abuse import Lexicon
from tickwin.llm.corpus import assign_fold, read_corpus_table
from tickwin.llm.levenshtein import LexiconTrie, allowed_edits
from tickwin.llm.toxicity import (
    ToxicityModel,
    compute_document_toxicity,
    fit_toxicity,
    score_toxicity,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (left_char != right_char),
                )
            )
    return row[-1]


def scores(spark, model, texts):
    scored = score_toxicity(make_documents_df(spark, enumerate(texts)), model)
    return [row.score for row in scored.orderBy("doc_id").collect()]


def test_levenshtein_automata_match_reference_edit_distance():
    rng = random.Random(17)
    terms = sorted(
        {"".join(rng.choices("abé", k=rng.randint(1, 11))) for _ in range(60)}
    )
    words = [
        "".join(rng.choices("aabbéé梦", k=rng.randint(0, 13))) for _ in range(1_500)
    ]
    terms, words = [*terms, "x" * 60], [*words, "x" * 62, "x" * 63, "x" * 500]
    for word, actual in zip(
        words, LexiconTrie(terms).closest(pa.array(words)).to_pylist()
    ):
        candidates = [(distance(word, term), index) for index, term in enumerate(terms)]
        expected = min(
            (
                (edits, index)
                for edits, index in candidates
                if edits <= allowed_edits(terms[index])
            ),
            default=(3, -1),
        )
        assert (actual["edits"], actual["term"]) == expected


def test_flags_misspelled_terms_but_not_quoted_terms(spark):
    model = ToxicityModel(Lexicon({"idiot": (1.0, 1.0), "worthless": (1.0, 1.0)}))
    # These insults are synthetic test data.
    abusive = [
        "You IDIOT!",
        "what an id1ot",
        "wortless",
        '5" wide. ' + "and so on " * 9 + "idiot",
    ]
    benign = [
        "She wrote “you idiot” there",
        'The word "idiot" is Greek',
        "an idea",
        *EDGE_CASE_TEXTS,
    ]
    actual = scores(spark, model, [*abusive, "fine " * 200_000 + "idiot", *benign])
    assert [score >= 0.5 for score in actual] == [True] * 5 + [False] * len(benign)
    assert actual[0] > actual[1]


def test_toxic_near_duplicates_do_not_add_benign_words_to_lexicon(spark):
    rng = random.Random(18)
    base_text = f"{random_text(rng, 40)} blorft {random_text(rng, 40)}"
    toxic_texts = [
        f"{random_text(rng, 20)} blorft {random_text(rng, 20)}" for _ in range(40)
    ]
    toxic_texts += [replace_random_words(rng, base_text, 1) for _ in range(100)]
    texts = toxic_texts + [random_text(rng, 60) for _ in range(1_500)] + EDGE_CASE_TEXTS
    labels = [(i, int(i < len(toxic_texts))) for i in range(len(texts))] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    model = fit_toxicity(
        make_documents_df(spark, enumerate(texts)),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    terms = [term for term in model.lexicon.weights if len(term) > 4]
    assert terms == ["blorft"]
    actual = scores(
        spark,
        model,
        [f"{random_text(rng, 40)} {word}" for word in ("blorft", "blorfd", "")],
    )
    assert [score >= 0.5 for score in actual] == [True, True, False]


def test_no_labels_and_no_documents(spark):
    model = fit_toxicity(
        make_documents_df(spark, [(1, "a")]), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert all(0 < score < 0.5 for score in scores(spark, model, EDGE_CASE_TEXTS))
    assert scores(spark, model, []) == []


def test_held_out_precision_and_recall_without_label_leakage(
    spark, large_tables, tmp_path
):
    labels = read_corpus_table(spark, large_tables, "labels")
    flipped_label = when(assign_fold(5) == 0, 1 - col("toxic")).otherwise(col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{large_tables}/documents.parquet")
    predictions = (
        compute_document_toxicity(spark, str(tmp_path))
        .filter("held_out")
        .join(labels, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = predictions.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives / predicted_positives >= 0.9
        and true_positives / actual_positives >= 0.8
    ), (true_positives, predicted_positives, actual_positives)
