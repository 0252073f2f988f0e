"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = (
    "count",
    "words",
    "word",
    "digest",
    "node",
    "score",
    "ids",
    "start",
    "spans",
    "salt",
)

EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "?!", "É é 梦 🙂", "a\x00b", "same " * 300]


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string")
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMNS})


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_replacements: int) -> str:
    """Return the text with ``n_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict of tuples keyed by the DataFrame's first column."""
    return {row[0]: tuple(row[name] for name in columns) for row in df.collect()}


def expected_component_ids(ids, edges) -> dict:
    """Map each ID to the lowest ID in its connected component."""
    labels = {node: node for node in ids}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
