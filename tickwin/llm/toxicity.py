"""Document toxicity scoring with a lexicon learned from labelled documents.

Training makes three passes over all labelled documents, without sampling:

1. Build the lexicon from words that are far more likely in toxic documents than in clean ones.
2. Weight each term's misspellings (see ``levenshtein``) by how well they predict toxicity.
3. Fit a logistic regression that maps a text's term weights (see ``abuse``) to a probability.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    length,
    pmod,
    shiftleft,
    when,
)

from tickwin.llm import arrays
from tickwin.llm.abuse import QUOTE, AbuseScorer, Lexicon, tokenize_with_quotes
from tickwin.llm.corpus import (
    assign_fold,
    select_id_and_text,
    cache_per_worker,
    read_corpus_table,
    text_or_empty,
)
from tickwin.llm.levenshtein import MAX_TERM_LENGTH
from tickwin.operators.skew import join_lookup
from tickwin.workspace import materialize, short_lived_copies

# Limits the size of the broadcast model; the terms with the highest log odds are kept.
MAX_TERMS = 50_000

# Assumed likelihood ratio of a toxic term (toxic vs. clean), and prior odds that a word is toxic.
_LIKELIHOOD_RATIO = 100
_PRIOR_ODDS = 1e-3

# Coefficients before training: the intercept, then one weight per scorer feature.
_PRIOR_COEFFICIENTS = (-3.0, 4.0, 4.0, 1.0, 0.0)

# Features are binned for training. They are log-scaled, so few distinct combinations remain.
_FEATURE_BIN_WIDTH = 0.25

_CHUNK_BYTES = 2 * arrays.CHUNK_BYTES


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic coefficients. The default ``curve`` suits a hand-written lexicon."""

    lexicon: Lexicon
    curve: tuple[float, ...] = _PRIOR_COEFFICIENTS


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Other values are ignored, and conflicting labels resolve to 1. The lexicon is empty unless
    there is at least one toxic and one clean text.
    """
    doc_labels = labels.filter(col("toxic").isin(0, 1)).groupBy("doc_id")
    with short_lived_copies(docs.sparkSession):
        doc_labels = materialize(
            doc_labels.agg((F.max("toxic") == 1).alias("toxic")), "labels"
        )
        examples = join_lookup(select_id_and_text(docs), doc_labels, ["doc_id"]).select(
            "toxic", "text"
        )
        lexicon = _reweight_misspellings(examples, _learn_toxic_terms(examples))
        return ToxicityModel(lexicon, _fit_logistic_regression(examples, lexicon))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 to ``docs``, based only on each row's full ``text``.

    Null text is scored as empty. All rows are kept, and any existing ``score`` is replaced.
    """
    get_scorer, (intercept, *weights) = (
        _broadcast_scorer(docs, model.lexicon),
        model.curve,
    )

    def score(texts: pa.Array) -> pa.Array:
        chunks = arrays.iter_text_chunks(
            [pa.record_batch({"text": texts})], _CHUNK_BYTES
        )
        features = np.vstack([get_scorer().features(chunk["text"]) for chunk in chunks])
        return pa.array(_logistic(intercept + (features * weights).sum(axis=1)))

    return docs.withColumn("score", arrow_udf(score, "double")(text_or_empty()))


def compute_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on those that are not ``held_out``."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = assign_fold(5).eqNullSafe(0)
    return score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def _broadcast_scorer(df: DataFrame, lexicon: Lexicon) -> Callable[[], AbuseScorer]:
    return cache_per_worker(
        df.sparkSession, AbuseScorer, lexicon.weights, asdict(lexicon.context)
    )


def _logistic(log_odds):
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count documents by word, label and, if toxic, the words around its first occurrence."""
    for chunk in arrays.iter_text_chunks(batches, _CHUNK_BYTES):
        words = tokenize_with_quotes(chunk["text"])
        rows = arrays.parent_indices(np.diff(words.offsets))
        first_indices = np.unique((rows << 32) | words.codes, return_index=True)[1]
        toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[rows[first_indices]]
        occurrences = {"toxic": toxic, "word": words.codes[first_indices]}
        for name, shift in (("before", -1), ("after", 1)):
            is_neighbour = toxic & (
                np.append(rows, -1)[first_indices + shift] == rows[first_indices]
            )
            occurrences[name] = pa.array(
                words.codes.take(first_indices + shift, mode="clip"), mask=~is_neighbour
            )
        counts = (
            pa.table(occurrences)
            .group_by(list(occurrences), False)
            .aggregate([([], "count_all")])
        )
        decoded = {
            name: words.distinct.take(counts[name])
            for name in ("word", "before", "after")
        }
        word_counts = pa.table(
            {"toxic": counts["toxic"], **decoded, "docs": counts["count_all"]}
        )
        yield from word_counts.to_batches()


def _learn_toxic_terms(examples: DataFrame) -> dict[str, float]:
    """Return likely toxic terms, mapped to their probability of being toxic.

    Duplicates of a toxic text must not turn all its rare words into terms. A word's toxic support
    is therefore based on context: take the most frequent preceding word for each following word,
    and count the distinct results. A duplicate adds no support, even if one neighbour was edited.
    """
    schema = "toxic boolean, word string, before string, after string, docs long"
    toxic = col("toxic")
    doc_count = F.sum("docs").alias("docs")
    counts = materialize(
        examples.mapInArrow(_count_words, schema)
        .groupBy("toxic", "word", "before", "after")
        .agg(doc_count)
        .groupBy("toxic", "word", "after")
        # Pack the count above the preceding word's hash, so that max picks the most frequent word.
        .agg(
            doc_count,
            F.max(shiftleft("docs", 24) + pmod(F.hash("before"), 2**24)).alias("usual"),
        )
        .groupBy("toxic", "word", col("usual") % 2**24)
        .agg(doc_count)
        .groupBy("word")
        .agg(
            count_if(toxic).alias("support"),
            F.sum(when(toxic, col("docs")).otherwise(0)).alias("in_toxic"),
            F.sum(when(toxic, 0).otherwise(col("docs"))).alias("in_clean"),
        ),
        "word-counts",
    )
    toxic_total, clean_total = counts.agg(F.sum("in_toxic"), F.sum("in_clean")).first()
    if not toxic_total or not clean_total:
        return {}
    base_odds = toxic_total / clean_total
    log_ratio_per_occurrence = math.log(
        (1 + base_odds) / (1 + _LIKELIHOOD_RATIO * base_odds)
    )
    log_odds = (
        math.log(_PRIOR_ODDS)
        + col("support") * (log_ratio_per_occurrence + math.log(_LIKELIHOOD_RATIO))
        + col("in_clean") * log_ratio_per_occurrence
    )
    terms = (
        counts.filter((col("word") != QUOTE) & (length("word") <= MAX_TERM_LENGTH))
        .select("word", log_odds.alias("log_odds"))
        .filter("log_odds > -1")
        .orderBy(desc("log_odds"), "word")
        .take(MAX_TERMS)
    )
    return {term.word: float(_logistic(term.log_odds)) for term in terms}


def _reweight_misspellings(examples: DataFrame, terms: dict[str, float]) -> Lexicon:
    """Build a lexicon that down-weights a term's fuzzy matches if they occur in clean texts."""
    get_scorer = _broadcast_scorer(examples, Lexicon(dict.fromkeys(terms, (1.0, 1.0))))

    def find_misspellings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches, _CHUNK_BYTES):
            hits = get_scorer().hits(tokenize_with_quotes(chunk["text"]))
            rows, term_ids = np.unique(
                np.stack([hits.row, hits.term])[:, hits.edits > 0], axis=1
            )
            yield pa.record_batch(
                {"term": term_ids.copy(), "toxic": chunk["toxic"].take(rows.copy())}
            )

    # Smooth with one toxic pseudocount, so that unseen misspellings keep their full weight.
    toxic_rate = (count_if("toxic") + 1) / (count("*") + 1)
    matches = examples.mapInArrow(find_misspellings, "term long, toxic boolean")
    factors = dict(matches.groupBy("term").agg(toxic_rate**2).collect())
    indexed_terms = enumerate(terms.items())
    return Lexicon(
        {
            term: (weight, weight * factors.get(term_id, 1.0))
            for term_id, (term, weight) in indexed_terms
        }
    )


def _fit_logistic_regression(
    examples: DataFrame, lexicon: Lexicon
) -> tuple[float, ...]:
    """Fit a logistic regression on the feature histogram, L2-regularised towards the prior."""
    get_scorer = _broadcast_scorer(examples, lexicon)

    def bin_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches, _CHUNK_BYTES):
            bins = np.rint(
                get_scorer().features(chunk["text"]) / _FEATURE_BIN_WIDTH
            ).astype(np.int32)
            offsets = np.arange(len(bins) + 1) * bins.shape[1]
            bin_vectors = arrays.build_list_array(bins.ravel(), offsets)
            yield pa.record_batch({"cell": bin_vectors, "toxic": chunk["toxic"]})

    binned = examples.mapInArrow(bin_features, "cell array<int>, toxic boolean")
    histogram = sorted(binned.groupBy("cell", "toxic").count().collect())
    rows = [[row["count"], row.toxic, *row.cell] for row in histogram]
    prior = np.array(_PRIOR_COEFFICIENTS)
    counts, toxic, *bins = np.array(rows, float).reshape(-1, len(prior) + 1).T
    features = np.column_stack(
        [np.ones(len(rows)), *(_FEATURE_BIN_WIDTH * np.array(bins))]
    )

    def loss(coefs: np.ndarray) -> float:
        margins = (1 - 2 * toxic) * (features @ coefs)
        return counts @ np.logaddexp(0, margins) + (coefs - prior) @ (coefs - prior) / 2

    coefs = prior
    for _ in range(50):
        probs = _logistic(features @ coefs)
        gradient = features.T @ (counts * (probs - toxic)) + coefs - prior
        hessian = (features.T * counts * probs * (1 - probs)) @ features + np.eye(
            len(prior)
        )
        newton_step = np.linalg.solve(hessian, gradient)
        coefs = min(
            (coefs - newton_step / 2**halvings for halvings in range(20)), key=loss
        )
    return tuple(coefs.tolist())
