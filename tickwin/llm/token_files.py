"""Store a corpus as a single stream of token ids in compressed, checksummed blocks.

Blocks are stored as Parquet rows, so Spark commits only complete blocks on any file system and can
split the files for reading. ``part`` is the index of the ``doc_id`` range partition, and ``offset``
is the block's token offset within it. Each block holds whole documents and decodes independently:

    magic, document count, token count, alphabet size, directory bytes, ids CRC-32   (6 x 4 bytes)
    deflated directory, one entry per document: doc_id (8 bytes), non-null flag (1), length (4)
    range-coded token ids
    CRC-32 of all the above

Integers are little-endian, and token ids are checksummed as unsigned 32-bit integers.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tickwin.llm import arrays
from tickwin.llm.corpus import select_id_and_text, read_corpus_table, tokenizer_file
from tickwin.llm.range_coder import compress_ids, decompress_ids
from tickwin.llm.tokenizing import broadcast_encoder
from tickwin.operators.skew import join_lookup
from tickwin.workspace import materialize, make_unique_path

TOKENS_PER_BLOCK = 4_000_000

_MAGIC = b"TKB1"
_HEADER_FORMAT = "<4s5I"
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("length", "<u4")])


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 1,
    block_ids: int = TOKENS_PER_BLOCK,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``path`` must not exist. Null or empty text produces only ``end_id``. Rows with a null id sort
    first, duplicate rows are all written, and ties on id are broken by text hash. A document with
    more than ``block_ids`` tokens produces an oversized block. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches):
            ids, lengths = arrays.values_and_lengths(get_encoder()(chunk["text"]))
            terminated_ids = np.insert(ids, np.cumsum(lengths), end_id)
            id_lists = arrays.build_list_array(
                terminated_ids, arrays.lengths_to_offsets(lengths + 1)
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": id_lists})

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for documents in _split_into_blocks(tokenize_batches(batches), block_ids):
            n_tokens = len(documents["ids"].flatten())
            row = {
                "part": partition_id,
                "offset": offset,
                "n_ids": n_tokens,
                "block": pack_block(documents),
            }
            yield pa.RecordBatch.from_pylist([row])
            offset += n_tokens

    sort_keys = ("doc_id", "text_hash")
    blocks = (
        select_id_and_text(docs)
        .withColumn("text_hash", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_blocks, "part long, offset long, n_ids long, block binary")
    )
    blocks.write.parquet(path, compression="none")


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset, ``n_tokens``, ``ids_crc32`` and ``ids``.

    Every block is decoded and verified, even if ``with_ids`` is false. Corruption fails the job.
    """

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in zip(batch["start"].to_pylist(), batch["block"]):
                documents = unpack_block(block.as_py())
                ids, lengths = arrays.values_and_lengths(documents["ids"])
                offsets = arrays.lengths_to_offsets(lengths)
                columns = {
                    "doc_id": documents["doc_id"],
                    "start": start + offsets[:-1],
                    "n_tokens": lengths,
                    "ids_crc32": list(
                        map(zlib.crc32, np.split(ids.astype("<u4"), offsets[1:-1]))
                    ),
                }
                yield pa.record_batch(
                    columns | ({"ids": documents["ids"]} if with_ids else {})
                )

    blocks = spark.read.parquet(path)
    # This unpartitioned window processes only one row per writer task.
    partition_start = F.sum("n_ids").over(Window.orderBy("part")) - col("n_ids")
    partitions = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    partitions = materialize(
        partitions.select("part", partition_start.alias("part_start")), "token-parts"
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return (
        join_lookup(blocks, partitions, ["part"])
        .selectExpr("part_start + offset AS start", "block")
        .mapInArrow(decode_blocks, f"{schema}, ids array<int>" if with_ids else schema)
    )


def build_token_stream_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read back each document's stream offset, token count and checksum."""
    path = make_unique_path(spark, "token-files")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, path, with_ids=False)


def pack_block(documents: pa.RecordBatch) -> bytes:
    """Serialize rows of ``doc_id`` and ``ids`` into one block."""
    ids, lengths = arrays.values_and_lengths(documents["ids"])
    entries = np.empty(len(documents), _ENTRY_DTYPE)
    entries["doc_id"] = documents["doc_id"].fill_null(0).to_numpy()
    entries["has_id"] = documents["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    entries["length"] = lengths
    directory = zlib.compress(entries.tobytes())
    alphabet_size = int(ids.max(initial=0)) + 1
    checksum = zlib.crc32(ids.astype("<u4"))
    header_fields = (
        _MAGIC,
        len(entries),
        len(ids),
        alphabet_size,
        len(directory),
        checksum,
    )
    body = (
        struct.pack(_HEADER_FORMAT, *header_fields)
        + directory
        + compress_ids(ids, alphabet_size)
    )
    return body + zlib.crc32(body).to_bytes(4, "little")


def unpack_block(block: bytes) -> pa.RecordBatch:
    """Deserialize a block written by ``pack_block``. Raise ``ValueError`` if it is corrupt."""
    body, trailer = block[:-4], block[-4:]
    if not body.startswith(_MAGIC) or zlib.crc32(body) != int.from_bytes(
        trailer, "little"
    ):
        raise ValueError("a token block is damaged")
    _, n_docs, n_tokens, alphabet_size, directory_bytes, checksum = struct.unpack_from(
        _HEADER_FORMAT, body
    )
    payload = body[struct.calcsize(_HEADER_FORMAT) :]
    entries = np.frombuffer(
        zlib.decompress(payload[:directory_bytes]), _ENTRY_DTYPE, n_docs
    )
    ids = decompress_ids(payload[directory_bytes:], n_tokens, alphabet_size)
    if zlib.crc32(ids.astype("<u4")) != checksum:
        raise ValueError("a token block does not decode to the ids that were written")
    return pa.record_batch(
        {
            "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
            "ids": arrays.build_list_array(
                ids, arrays.lengths_to_offsets(entries["length"])
            ),
        }
    )


def _split_into_blocks(
    chunks: Iterable[pa.RecordBatch], block_ids: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch documents into groups of about ``block_ids`` tokens."""
    pending = []
    for chunk in chunks:
        documents = pa.concat_batches([*pending, chunk])
        *full_slices, remainder = arrays.slice_by_size(
            documents["ids"].value_lengths().to_numpy(), block_ids
        )
        yield from (documents[rows] for rows in full_slices)
        pending = [documents[remainder]]
    yield from pending
