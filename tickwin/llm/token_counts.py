"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

All measures are additive: an insert adds a document's counts, a delete subtracts them, and an
update does both, so the ledger never needs to rescan the corpus.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, lit, zeroifnull

from tickwin.llm.arrays import iter_text_chunks
from tickwin.llm.corpus import text_or_empty
from tickwin.llm.tokenizing import broadcast_encoder
from tickwin.workspace import SharedPath, read_folders, write_atomically

GROUP_KEYS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_docs", "n_tokens", "n_bytes")

_SCHEMA = ", ".join(
    [*(f"{key} string" for key in GROUP_KEYS), *(f"{name} long" for name in MEASURES)]
)
_COMMIT_DIR_PATTERN = re.compile(r"v(\d+)-([\w.-]+)", re.ASCII)


def get_tokenizer_version(tokenizer_path: str) -> str:
    """Return the file stem plus a content hash prefix, so a modified file gets a new version."""
    path = Path(tokenizer_path)
    return f"{path.stem}@{hashlib.sha256(path.read_bytes()).hexdigest()[:12]}"


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, the ledger's grouping keys and the measures for each row of ``docs``.

    Null text counts as a document with zero tokens, null is a valid source or language, and
    duplicate rows are each counted. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield (
                chunk.drop_columns("text")
                .append_column(
                    "n_tokens", pc.list_value_length(get_encoder()(chunk["text"]))
                )
                .append_column(
                    "n_bytes", pc.binary_length(chunk["text"]).cast(pa.int32())
                )
            )

    key_columns = [col(name).cast("string") for name in ("source", "lang")]
    return (
        docs.select(
            col("doc_id").cast("long"), *key_columns, text_or_empty().alias("text")
        )
        .mapInArrow(
            count_partition,
            "doc_id long, source string, lang string, n_tokens int, n_bytes int",
        )
        .withColumn("tokenizer_version", lit(get_tokenizer_version(tokenizer_path)))
        .withColumn("n_docs", lit(1))
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that add these document counts to the totals."""
    return _build_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that subtract these documents, given the counts they were inserted with."""
    return _build_signed_deltas(counts, -1)


def build_update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return deltas for documents whose counts, source, language or tokenizer have changed."""
    return build_delete_deltas(old_counts).unionByName(build_insert_deltas(new_counts))


@dataclass(frozen=True)
class TokenLedger:
    """Token totals stored in a directory. Supports only one writer at a time.

    A commit stages the new totals and then renames them to ``v<number>-<batch id>``. The rename
    atomically publishes the totals and records the batch, so a crash cannot leave a partial commit.
    """

    spark: SparkSession
    path: str

    def commit(self, deltas: DataFrame, batch_id: int | str) -> bool:
        """Apply a batch of deltas, or return False without computing it if already committed.

        Batches may arrive out of order; a total is temporarily negative if a delete precedes its
        insert. Groups whose measures are all zero are dropped. Can be passed to ``foreachBatch``.
        """
        commits = self._commits()
        if str(batch_id) in commits:
            return False
        commit_dir = f"v{len(commits)}-{batch_id}"
        if not _COMMIT_DIR_PATTERN.fullmatch(commit_dir):
            raise ValueError("a batch id consists of letters, digits, '_', '.' and '-'")
        totals = (
            self.totals()
            .unionByName(deltas.select(*GROUP_KEYS, *MEASURES))
            .groupBy(*GROUP_KEYS)
            .agg(*[F.sum(name).alias(name) for name in MEASURES])
            .filter(" OR ".join(f"{name} != 0" for name in MEASURES))
        )
        write_atomically(totals, f"{self.path}/{commit_dir}")
        return True

    def totals(self) -> DataFrame:
        """Return totals by source, language and tokenizer version; empty until the first commit."""
        latest_paths = list(self._commits().values())[-1:]
        return read_folders(self.spark, latest_paths, _SCHEMA)

    def rollup(self) -> DataFrame:
        """Return the totals plus subtotals across sources and languages per tokenizer version.

        ``all_sources`` and ``all_langs`` distinguish subtotal rows from a null source or language.
        """
        grouping_sets = [GROUP_KEYS, GROUP_KEYS[1:], GROUP_KEYS[::2], GROUP_KEYS[2:]]
        grouping_flags = [
            grouping(key).cast("boolean").alias(f"all_{key}s") for key in GROUP_KEYS[:2]
        ]
        sums = [F.sum(name).alias(name) for name in MEASURES]
        return (
            self.totals()
            .groupingSets(list(map(list, grouping_sets)), *GROUP_KEYS)
            .agg(*grouping_flags, *sums)
        )

    def _commits(self) -> dict[str, str]:
        """Map each batch id to its commit directory, oldest first."""
        matches = map(
            _COMMIT_DIR_PATTERN.fullmatch, SharedPath(self.spark, self.path).names()
        )
        sorted_matches = sorted(filter(None, matches), key=lambda match: int(match[1]))
        return {match[2]: f"{self.path}/{match[0]}" for match in sorted_matches}


def _build_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    measures = [(sign * zeroifnull(name).cast("long")).alias(name) for name in MEASURES]
    return counts.select(*GROUP_KEYS, *measures)
