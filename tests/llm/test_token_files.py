import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text
from tickwin.llm.corpus import read_corpus_table, tokenizer_file
from tickwin.llm.range_coder import ID_LIMIT, compress_ids, decompress_ids
from tickwin.llm.token_files import (
    pack_block,
    read_token_files,
    build_token_stream_index,
    unpack_block,
    write_token_files,
)
from tickwin.llm.tokenizing import TextEncoder

WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def reference_token_ids(texts, tokenizer_name=WORD_TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizers_library(name):
    rng = random.Random(8)
    fragments = [*"abAZ.,' \n\t\r1é́  Σİ梦🙂<|>", "'s", "'ll", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3_000)
    ]
    encoder = TextEncoder(Path(tokenizer_file(name)).read_text())
    for batch in (texts[:2_000], texts[1_000:]):
        assert encoder(pa.array(batch)).to_pylist() == reference_token_ids(batch, name)


@pytest.mark.parametrize("count", [0, 1, 511, 513, 200_000])
@pytest.mark.parametrize("alphabet", [1, 3, 50_000, ID_LIMIT])
def test_range_coder_round_trip(count, alphabet):
    ids = (np.random.default_rng(count).zipf(1.2, count) % alphabet).astype(np.int32)
    assert np.array_equal(
        decompress_ids(compress_ids(ids, alphabet), count, alphabet), ids
    )


def test_range_coder_adapts_to_first_and_second_order_context():
    def measure_bits_per_id(next_id):
        ids = [1, 2]
        for _ in range(300_000):
            ids.append(next_id(ids[-2], ids[-1]) % 61)
        return 8 * len(compress_ids(np.array(ids), 61)) / len(ids)

    rng = random.Random(9)
    assert 5.9 < measure_bits_per_id(lambda _, __: rng.randrange(61)) < 6.3
    assert measure_bits_per_id(lambda _, last: last + 7) < 0.5
    assert (
        measure_bits_per_id(lambda second_last, last: 2 * second_last + 5 * last + 1)
        < 0.7
    )


def test_detects_truncated_and_corrupt_blocks():
    ids = pa.array([[5, 6, 1], [1]], pa.list_(pa.int32()))
    batch = pa.record_batch({"doc_id": [None, -4], "ids": ids})
    block = pack_block(batch)
    assert unpack_block(block).equals(batch)
    # Simulate corruption by truncating the block or flipping a bit at each offset.
    for offset in range(len(block)):
        for corrupt_block in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :],
        ):
            with pytest.raises(ValueError, match="damaged"):
                unpack_block(corrupt_block)


def test_token_files_store_edge_case_rows_in_doc_id_order(spark, tmp_path):
    rng = random.Random(10)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 50_000),
        *(random_text(rng, 100) for _ in range(40)),
    ]
    rows = [(None, "no id"), (-9, "twice"), (-9, "twice"), *enumerate(texts)]
    docs = make_documents_df(spark, rng.sample(rows, len(rows)))
    write_token_files(
        docs,
        f"{tmp_path}/ids",
        tokenizer_file(WORD_TOKENIZER_FILE),
        end_id=7,
        block_ids=2_000,
    )
    offset = 0
    actual = read_token_files(spark, f"{tmp_path}/ids").orderBy("start").collect()
    expected = reference_token_ids(text for _, text in rows)
    for row, (doc_id, _), ids in zip(actual, rows, expected, strict=True):
        assert (row.doc_id, row.start, row.ids) == (doc_id, offset, [*ids, 7])
        offset += len(ids) + 1


def test_empty_table(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []),
        f"{tmp_path}/ids",
        tokenizer_file(WORD_TOKENIZER_FILE),
    )
    assert read_token_files(spark, f"{tmp_path}/ids").count() == 0


def test_query_on_sample_tables(spark, medium_tables):
    docs = (
        read_corpus_table(spark, medium_tables, "documents").orderBy("doc_id").collect()
    )
    offset, expected = 0, []
    for doc, ids in zip(docs, reference_token_ids(doc.text for doc in docs)):
        expected.append(
            (doc.doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        )
        offset += len(ids) + 1
    assert (
        sorted(map(tuple, build_token_stream_index(spark, medium_tables).collect()))
        == expected
    )
