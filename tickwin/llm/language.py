"""Identify languages with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and
are stored slot by slot with one bit per language, so ANDing an n-gram's slots gives a bitmask of
the languages that contain it. A text's hits are counted per language and corrected for the filter's
false positive rate. The language with the highest hit rate is the prediction.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc

from tickwin.llm import arrays
from tickwin.llm.corpus import (
    assign_fold,
    cache_per_worker,
    read_corpus_table,
    text_or_empty,
)
from tickwin.llm.words import to_code_points, extract_normalized_words
from tickwin.operators.skew import join_lookup, make_unique_column_name
from tickwin.workspace import materialize, releasing_copies

UNDETERMINED = "und"

# Caps the broadcast filters at 32 bytes per slot.
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_NUM_HASHES = 3

# Words are deduplicated per chunk, so larger chunks reduce repeated work.
_CHUNK_BYTES = 2 * arrays.CHUNK_BYTES
_LETTER_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Bit ``i`` of row ``j`` of ``masks`` is slot ``j`` in the filter for ``languages[i]``.
    """

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        words = extract_normalized_words(texts)
        ngram_counts, *hit_counts = (
            np.diff(arrays.lengths_to_offsets(counts[words.codes])[words.offsets])
            for counts in self._popcounts(words.distinct)
        )
        best_lang = np.full(len(texts), len(self.languages))
        best_score = np.full(len(texts), -np.inf)
        for lang_index, (hits, fp_rate) in enumerate(
            zip(hit_counts, self.false_positive_rates)
        ):
            hit_rate = (hits / np.maximum(ngram_counts, 1) - fp_rate) / max(
                1 - fp_rate, 1e-9
            )
            is_better = (ngram_counts > 0) & (hit_rate > best_score)
            best_lang[is_better], best_score[is_better] = (
                lang_index,
                hit_rate[is_better],
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_lang)
        return pa.StructArray.from_arrays(
            [labels, np.clip(best_score, 0, 1)], ["lang_pred", "score"]
        )

    def _popcounts(self, words: pa.Array) -> np.ndarray:
        """Return per-word counts: total n-grams in row 0, then a row of hits for each language."""
        counts = np.zeros((1 + len(self.languages), len(words)), np.int32)
        for batch_slice, ngrams, word_indices in _hash_ngrams(words):
            slot_masks = [
                self.masks.take(slots, axis=0)
                for slots in _slots(ngrams, len(self.masks))
            ]
            masks = np.bitwise_and.reduce(slot_masks)
            batch_size = batch_slice.stop - batch_slice.start
            counts[0, batch_slice] = np.bincount(word_indices, minlength=batch_size)
            for lang_index in range(len(self.languages)):
                bits = (masks[:, lang_index >> 3] >> (lang_index & 7)) & 1
                counts[1 + lang_index, batch_slice] = np.bincount(
                    word_indices, bits, batch_size
                )
        return counts


def fit_language_filters(
    docs: DataFrame,
    slot_bits: int = 22,
    least_share: float = 1e-6,
    dominance: float = 0.25,
) -> LanguageFilters:
    """Fit filters on the ``text`` of rows with a ``lang``, ignoring other rows and columns.

    An n-gram is characteristic of a language if its relative frequency is at least ``least_share``,
    which bounds the filter's load, and at least ``dominance`` times its highest relative frequency
    in any language. This keeps passages quoted from other languages out of the filter. Languages
    are ordered by amount of training text, largest first.
    """
    ngrams = _grams_at_home(docs, least_share, dominance)
    totals = ngrams.select("lang", "total").distinct()
    sorted_totals = totals.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
    if len(sorted_totals) > MAX_LANGUAGES:
        raise ValueError(f"cannot tell more than {MAX_LANGUAGES} languages apart")
    languages = [row.lang for row in sorted_totals]
    num_slots = 1 << slot_bits

    def build_bloom_filter(group: pa.Table) -> pa.Table:
        bits = np.zeros(num_slots, bool)
        bits[
            np.concatenate(_slots(group["gram"].to_numpy().view(np.uint64), num_slots))
        ] = True
        return pa.table(
            {"lang": group["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    filters = ngrams.groupBy("lang").applyInArrow(
        build_bloom_filter, "lang string, bits binary"
    )
    masks = np.zeros((num_slots, -(-len(languages) // 8)), np.uint8)
    fp_rates = np.zeros(len(languages))
    for row in filters.collect():
        lang_index, bits = languages.index(row.lang), np.unpackbits(
            np.frombuffer(row.bits, np.uint8)
        )
        masks[:, lang_index >> 3] |= bits << (lang_index & 7)
        fp_rates[lang_index] = bits.mean() ** _NUM_HASHES
    return LanguageFilters(languages, masks, fp_rates)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams matching that language.

    Only ``text`` is read, without truncation. Null texts and texts without letters get ``und`` and
    a score of 0, as do all texts if no language was fitted. Ties go to the language with more
    training text. All rows are kept, and existing columns with either name are overwritten.
    """
    prediction = _make_language_udf(docs.sparkSession, filters)(text_or_empty())
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def drop_unidentified(docs: DataFrame, min_score: float = 0.25) -> DataFrame:
    """Fit filters on the training folds and keep the documents in a recognized language."""
    language_udf = _make_language_udf(
        docs.sparkSession, fit_language_filters(docs.filter(~_is_held_out()))
    )
    temp_col = make_unique_column_name("verdict", docs)
    prediction = col(temp_col)
    is_identified = (prediction.lang_pred != UNDETERMINED) & (
        prediction.score >= min_score
    )
    return (
        docs.withColumn(temp_col, language_udf(text_or_empty()))
        .filter(is_identified)
        .drop(temp_col)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on the two thirds that are not ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_filters(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def _is_held_out() -> Column:
    return assign_fold(3).eqNullSafe(1)


def _make_language_udf(
    spark: SparkSession, filters: LanguageFilters
) -> Callable[[Column], Column]:
    get_filters = cache_per_worker(spark, LanguageFilters, *vars(filters).values())

    def identify(texts: pa.Array) -> pa.Array:
        chunks = arrays.iter_text_chunks(
            [pa.record_batch({"text": texts})], _CHUNK_BYTES
        )
        return pa.concat_arrays(
            [get_filters().identify(chunk["text"]) for chunk in chunks]
        )

    return arrow_udf(identify, "lang_pred string, score double")


@releasing_copies
def _grams_at_home(docs: DataFrame, least_share: float, dominance: float) -> DataFrame:
    """Return a row per ``lang`` and characteristic ``gram``, with the language's n-gram ``total``."""
    labelled = docs.select(col("lang").cast("string"), text_or_empty().alias("text"))
    counts = materialize(
        labelled.filter("lang IS NOT NULL")
        .mapInArrow(_count_ngrams, "lang string, gram long, uses double")
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses")),
        "gram-counts",
    )
    totals = materialize(
        counts.groupBy("lang").agg(F.sum("uses").alias("total")), "gram-totals"
    )
    return (
        join_lookup(counts, totals, ["lang"])
        .withColumn("share", col("uses") / col("total"))
        .filter(col("share") >= least_share)
        .withColumn("top_share", F.max("share").over(Window.partitionBy("gram")))
        .filter(col("share") >= dominance * col("top_share"))
        .select("lang", "total", "gram")
    )


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each batch's slice of ``words``, its n-gram hashes and their batch-local word indices.

    An n-gram is a run of letters with an optional leading or trailing space. Words without letters
    produce no n-grams.
    """
    letters = pc.replace_substring_regex(words, r"(^\pM|[^\pL\pM])\PL*", " ")
    padded = pc.binary_join_element_wise(" ", letters, " ", "")
    for batch_slice in arrays.slice_by_size(
        pc.binary_length(padded).to_numpy(), _LETTER_BATCH_SIZE
    ):
        code_points, lengths = to_code_points(padded[batch_slice])
        word_indices = arrays.parent_indices(lengths)
        is_letter = code_points != ord(" ")
        hashes = arrays.mix64(code_points.astype(np.uint64))
        is_valid = is_letter
        ngrams = [(hashes[is_valid], word_indices[is_valid])]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            hashes = arrays.mix64(hashes[:-1] + code_points[offset:])
            if offset == 1:
                is_valid = is_letter[:-1] | is_letter[1:]
            else:
                is_valid = is_valid[:-1] & is_letter[offset - 1 : -1]
            ngrams.append((hashes[is_valid], word_indices[: len(is_valid)][is_valid]))
        yield batch_slice, *map(np.concatenate, zip(*ngrams))


def _slots(hashes: np.ndarray, num_slots: int) -> list[np.ndarray]:
    """Compute slots by double hashing: a hash's low half is the start, its high half the stride."""
    start = hashes.astype(np.uint32)
    stride = (hashes >> 32).astype(np.uint32) | 1
    return [(start + i * stride) & (num_slots - 1) for i in range(_NUM_HASHES)]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_text_chunks(batches, 2 * _CHUNK_BYTES):
        for language in chunk["lang"].unique():
            words = extract_normalized_words(
                chunk["text"].filter(pc.equal(chunk["lang"], language))
            )
            word_counts = np.bincount(words.codes, minlength=len(words.distinct))
            partial_counts = [
                _sum_by_key(ngrams, word_counts[batch_slice][word_indices])
                for batch_slice, ngrams, word_indices in _hash_ngrams(words.distinct)
            ]
            ngrams, totals = _sum_by_key(*map(np.concatenate, zip(*partial_counts)))
            columns = [pa.repeat(language, len(ngrams)), ngrams.view(np.int64), totals]
            yield pa.record_batch(columns, ["lang", "gram", "uses"])


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(keys).dictionary_encode()
    sums = np.bincount(encoded.indices.to_numpy(), values).astype(np.float64)
    return encoded.dictionary.to_numpy(), sums
