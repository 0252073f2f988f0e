"""SentencePiece encoding and decoding of a corpus.

Texts are split into words at boundaries that no piece can span, so a text's token ids are the
concatenation of its words' ids. Each distinct word is encoded once by ``lattice``. The most frequent
words are then broadcast, up to a size limit in bytes. The ids of the remaining words, including all
that occur only once, are joined only to the documents that contain them.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    collect_set,
    flatten,
    floor,
    length,
    log2,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from tickwin.llm import arrays
from tickwin.llm.corpus import (
    select_id_and_text,
    cache_per_worker,
    read_corpus_table,
    tokenizer_file,
)
from tickwin.llm.lattice import encode_words
from tickwin.llm.piece_model import (
    IDENTITY_NORMALIZER_SPEC,
    KEEP_SPACES_SPEC,
    PieceModel,
    replace_space_markers,
)
from tickwin.llm.words import TokenizedTexts, lookup_indices, split_on_byte_pairs
from tickwin.operators.skew import join_lookup
from tickwin.workspace import materialize, releasing_copies

COMMON_VOCAB_BYTES = 64 << 20

# Longer words, such as runs of one letter, would stall the fold. SentencePiece encodes them instead.
_MAX_LATTICE_CHARACTERS = 128

# Limits partition size so that each task's lattice edges fit in memory.
_WORDS_PER_TASK = 25_000

# Words are deduplicated per chunk, so larger chunks reduce shuffle volume.
_CHUNK_BYTES = 2 * arrays.CHUNK_BYTES

_ID_BATCH_SIZE = 1 << 18

# Type of the join key that identifies rows, even those with duplicate or null ids.
_ROW_TYPE = "struct<long_hash: long, short_hash: int>"
_END_OF_WORD = -1

Splitter = Callable[[pa.Array], TokenizedTexts]


def encode_documents(
    docs: DataFrame, model_path: str, max_broadcast_bytes: int = COMMON_VOCAB_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``n_tokens`` and ``lossless`` (whether the text round-trips).

    The ids match the SentencePiece library, with two exceptions: without byte fallback, an unknown
    id is emitted per unknown character rather than per run, and unigram scores are summed in double
    rather than single precision. Null texts are treated as empty and have no ids. Duplicate rows
    and rows with a null id are encoded normally, and other columns are ignored.
    """
    spark = docs.sparkSession
    model = PieceModel.load(model_path)
    texts = select_id_and_text(docs)
    split = _make_splitter(spark, model)
    decode = _make_decoder(model)
    vocabulary = _vocabulary(texts, split, model)
    min_bucket = _min_broadcast_bucket(
        vocabulary, _bytes_per_id(model), max_broadcast_bytes
    )
    is_common = _frequency_bucket() >= min_bucket
    entries = (
        vocabulary.filter(is_common).select("word", "ids").toArrow().combine_chunks()
    )
    broadcast_vocab = spark.sparkContext.broadcast(entries)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches):
            ids = _assemble_token_ids(
                split(chunk["text"]), broadcast_vocab.value, chunk["rare_ids"]
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": ids.cast(pa.list_(pa.int32())),
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "lossless": pc.equal(decode(ids), chunk["text"]),
                }
            )

    row_key = struct(xxhash64("doc_id", "text"), F.hash("text"))
    keyed_texts = texts.withColumn("row", row_key.cast(_ROW_TYPE))
    with_rare_ids = join_lookup(
        keyed_texts,
        _rare_ids(keyed_texts, vocabulary.filter(~is_common), split, broadcast_vocab),
        ["row"],
        "left",
    )
    schema = "doc_id long, ids array<int>, n_tokens long, lossless boolean"
    return with_rare_ids.drop("row").mapInArrow(encode, schema)


def decode_ids(ids: Column | str, model_path: str) -> Column:
    """Decode a column of token id arrays to text.

    Null arrays decode to an empty string. Control ids are skipped, null and out-of-range ids are
    treated as unknown, and invalid UTF-8 is replaced with U+FFFD.
    """
    return arrow_udf(_make_decoder(PieceModel.load(model_path)), "string")(ids)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to SentencePiece ids, with a round-trip check."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


def _make_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    surfaces = pa.array(model.surfaces(), pa.large_binary())
    unknown_id = model.unknown_id
    has_prefix_space = np.array(
        [model.adds_space and piece.startswith(" ") for piece in model.pieces]
    )

    def decode_batch(id_lists: pa.Array) -> list[str]:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, unknown_id)
        data, offsets = arrays.bytes_and_offsets(surfaces.take(ids))
        bounds = offsets[
            arrays.lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        # Strip the model's dummy prefix space, which belongs to the first non-empty token.
        first_ids = np.append(ids, unknown_id)[
            np.searchsorted(offsets, bounds[:-1], "right") - 1
        ]
        spans = zip(bounds[:-1] + has_prefix_space[first_ids], bounds[1:])
        return [
            data[start:stop].tobytes().decode(errors="replace") for start, stop in spans
        ]

    def decode(id_lists: pa.Array) -> pa.Array:
        slices = arrays.slice_by_size(
            id_lists.value_lengths().fill_null(0).to_numpy(), _ID_BATCH_SIZE
        )
        return pa.array(
            (
                text
                for batch_slice in slices
                for text in decode_batch(id_lists[batch_slice])
            ),
            pa.string(),
        )

    return decode


def _load_processor(proto: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=proto)


def _make_splitter(spark: SparkSession, model: PieceModel) -> Splitter:
    get_processor = cache_per_worker(
        spark, _load_processor, model.proto + KEEP_SPACES_SPEC
    )
    can_split = model.cuts()

    def split(texts: pa.Array) -> TokenizedTexts:
        texts = replace_space_markers(texts)
        if model.rewrites_text:
            texts = pa.array(
                map(get_processor().normalize, texts.to_pylist()), pa.string()
            )
        elif model.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), "", pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return split_on_byte_pairs(texts, can_split)

    return split


@releasing_copies
def _vocabulary(texts: DataFrame, split: Splitter, model: PieceModel) -> DataFrame:
    """Return each distinct ``word`` with its occurrence count (``uses``) and token ``ids``."""
    get_processor = cache_per_worker(
        texts.sparkSession, _load_processor, model.proto + IDENTITY_NORMALIZER_SPEC
    )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches, _CHUNK_BYTES):
            words = split(chunk["text"])
            yield pa.record_batch(
                {"word": words.distinct, "uses": np.bincount(words.codes)}
            )

    def encode_long_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = map(get_processor().encode, batch["word"].to_pylist())
            yield batch.append_column("ids", pa.array(ids, pa.list_(pa.int32())))

    counts = texts.select("text").mapInArrow(count_words, "word string, uses long")
    words = materialize(
        counts.groupBy("word").agg(F.sum("uses").alias("uses")), "words"
    )
    is_long = length("word") > _MAX_LATTICE_CHARACTERS
    short_words = words.filter(~is_long).repartition(
        1 + words.count() // _WORDS_PER_TASK, "word"
    )
    encoded_long_words = words.filter(is_long).mapInArrow(
        encode_long_words, "word string, uses long, ids array<int>"
    )
    ids = col("ids").cast(
        "array<smallint>" if _bytes_per_id(model) == 2 else "array<int>"
    )
    return (
        encode_words(short_words, model)
        .unionByName(encoded_long_words)
        .withColumn("ids", ids)
    )


def _bytes_per_id(model: PieceModel) -> int:
    return 2 if len(model.pieces) <= 1 << 15 else 4


def _frequency_bucket() -> Column:
    return floor(log2("uses"))


def _min_broadcast_bucket(
    vocabulary: DataFrame, bytes_per_id: int, budget_bytes: int
) -> int:
    """Return the lowest frequency bucket such that all words at or above it fit the budget.

    At most 64 buckets are collected. The result is never 0, because words that occur only once are
    not worth broadcasting.
    """
    entry_bytes = octet_length("word") + bytes_per_id * F.size("ids") + 8
    bucket_sizes = (
        vocabulary.groupBy(_frequency_bucket()).agg(F.sum(entry_bytes)).collect()
    )
    for bucket, size in sorted(bucket_sizes, reverse=True):
        budget_bytes -= size
        if budget_bytes < 0:
            return bucket + 1
    return 1


@releasing_copies
def _rare_ids(
    texts: DataFrame, rare: DataFrame, split: Splitter, common: Broadcast
) -> DataFrame:
    """Return the rare words' token ids per ``row``, in order, with a sentinel after each word."""

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches, _CHUNK_BYTES):
            words = split(chunk["text"])
            is_rare = lookup_indices(common.value["word"], words.distinct) < 0
            positions = np.flatnonzero(is_rare[words.codes])
            row_indices = np.searchsorted(words.offsets, positions, "right") - 1
            yield pa.record_batch(
                {
                    "row": chunk["row"].take(row_indices),
                    "place": (positions - words.offsets[row_indices]).astype(np.int32),
                    "word": words.distinct.take(words.codes[positions]),
                }
            )

    terminated_ids = (
        array_append("ids", _END_OF_WORD).cast(rare.schema["ids"].dataType).alias("ids")
    )
    # This join has no hot keys, since the most frequent words are excluded.
    return (
        texts.mapInArrow(
            extract_occurrences, f"row {_ROW_TYPE}, place int, word string"
        )
        .join(rare, "word")
        .groupBy("row")
        .agg(
            flatten(sort_array(collect_set(struct("place", terminated_ids))).ids).alias(
                "rare_ids"
            )
        )
    )


def _assemble_token_ids(
    words: TokenizedTexts, common: pa.Table, rare_ids: pa.ListArray
) -> pa.ListArray:
    """Build each text's token ids by interleaving common and rare word ids in word order."""
    indices = lookup_indices(common["word"], words.distinct)
    common_tokens = common["ids"].take(indices[indices >= 0]).combine_chunks()
    terminated_ids, _ = arrays.values_and_lengths(rare_ids)
    word_ends = np.flatnonzero(terminated_ids == _END_OF_WORD)
    rare_tokens = arrays.build_list_array(
        np.delete(terminated_ids, word_ends),
        np.append(0, word_ends - np.arange(len(word_ends))),
    )
    codes = np.where(indices >= 0, np.cumsum(indices >= 0) - 1, -1)[words.codes]
    codes[codes < 0] = len(common_tokens) + np.arange(len(rare_tokens))
    return words._replace(codes=codes).spell_out(
        pa.concat_arrays([common_tokens, rare_tokens.cast(common_tokens.type)])
    )
