"""Corpus table access and helpers shared by all corpus operators."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from tickwin.operators.skew import join_lookup
from tickwin.workspace import materialize


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions. Null text becomes empty."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def assign_fold(num_folds: int) -> Column:
    """Hash ``doc_id`` to a zero-based fold, stable across runs and engines. Null ids yield null."""
    return crc32(col("doc_id").cast("string")) % num_folds


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on ``doc_id``. Rows with a null id are kept."""
    excluded_ids = materialize(excluded_docs.select("doc_id"), "unwanted")
    quoted_cols = [f"`{name}`" for name in docs.columns]
    return join_lookup(docs, excluded_ids, ["doc_id"], "left_anti").select(*quoted_cols)


def cache_per_worker(spark: SparkSession, factory: Callable, *args) -> Callable:
    """Return a getter that evaluates ``factory(*args)`` once per Python worker and caches it.

    The arguments are broadcast, so they must be plain data of bounded size.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create():
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create
