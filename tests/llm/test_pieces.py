import random
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_documents_df
from tickwin.llm.corpus import read_corpus_table, tokenizer_file
from tickwin.llm.pieces import decode_ids, document_pieces, encode_documents


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def texts(library):
    """Return randomly concatenated pieces and character runs with tied BPE merge ranks."""
    rng = random.Random(11)
    pieces = [
        library.id_to_piece(n).replace("▁", " ") for n in range(259, len(library))
    ]
    concatenated = [
        "".join(rng.choices(pieces, k=rng.randint(1, 8))) for _ in range(3_000)
    ]
    runs = [
        "".join(rng.choices("  aab=-.\n", k=rng.randint(1, 40))) for _ in range(1_000)
    ]
    repeats = [f"x{char * count}the" for char in " a=*" for count in (*range(40), 500)]
    return [
        *EDGE_CASE_TEXTS,
        "a▁b",
        "𝔘n͜known",
        "<s></s><0x41>",
        *concatenated,
        *runs,
        *repeats,
    ]


@pytest.mark.parametrize("common_bytes", [1 << 26, 5_000], ids=["broadcast", "joined"])
def test_bpe_ids_match_sentencepiece(spark, model_path, library, texts, common_bytes):
    encoded_df = encode_documents(
        make_documents_df(spark, enumerate(texts)), model_path, common_bytes
    )
    assert collect_by_id(encoded_df, "ids") == {
        i: (library.encode(t or ""),) for i, t in enumerate(texts)
    }


def test_unigram_paths_score_at_least_as_high_as_sentencepiece(
    spark, model_path, texts, tmp_path
):
    # Keep the same pieces and scores, but override the model type to unigram.
    path = tmp_path / "unigram.model"
    path.write_bytes(Path(model_path).read_bytes() + b"\x12\x02\x18\x01")
    processor, words = SentencePieceProcessor(model_file=str(path)), texts[20:600]
    words = ["the" + "".join(filter(str.isalpha, text)) for text in words]
    encoded = collect_by_id(
        encode_documents(make_documents_df(spark, enumerate(words)), str(path)), "ids"
    )
    for doc_id, word in enumerate(words):
        (ids,) = encoded[doc_id]
        assert processor.decode(ids) == word
        # Use n-best search: this model's -1e9 score for a bare space breaks the fast encoder.
        best_ids, *_ = processor.nbest_encode(word, nbest_size=2)
        score, ref_score = (
            sum(processor.get_score(path_ids)) for path_ids in (ids, best_ids)
        )
        # After the large unknown-character penalty, SentencePiece's sums lose too much precision
        # for an exact comparison.
        assert (
            score >= ref_score
            if any(map(processor.is_byte, ids))
            else score == ref_score
        ), word


def test_applies_model_normalizer(spark, model_path, texts, tmp_path):
    # Configure the same model to trim and collapse whitespace.
    path = tmp_path / "trimming.model"
    path.write_bytes(Path(model_path).read_bytes() + b"\x1a\x02\x20\x01")
    processor = SentencePieceProcessor(model_file=str(path))
    rows = list(enumerate(texts[-400:]))
    encoded_df = encode_documents(make_documents_df(spark, rows), str(path))
    assert collect_by_id(encoded_df, "ids") == {
        i: (processor.encode(text),) for i, text in rows
    }


def test_decoding_matches_sentencepiece(spark, model_path, library, texts):
    sequences = [
        library.encode(text or "", add_bos=True, add_eos=True) for text in texts
    ]
    expected = [*map(library.decode, sequences), "", " ⁇  ⁇  ⁇ ", "�"]
    sequences += [None, [None, -1, 10**6], [library.piece_to_id("<0xC3>")]]
    df = spark.createDataFrame(list(enumerate(sequences)), "n long, ids array<int>")
    decoded = df.select("n", decode_ids("ids", model_path)).orderBy("n").collect()
    assert [row[1] for row in decoded] == expected


def test_handles_duplicate_rows_null_ids_and_long_texts(spark, model_path, library):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "c"),
        (2, "word " * 200_000),
        (3, "ab" * 100_000),
    ]
    result_df = encode_documents(
        make_documents_df(spark, [*rows, (4, "a▁b")]), model_path
    ).drop("ids")
    expected = [(doc_id, len(library.encode(text)), True) for doc_id, text in rows]
    assert Counter(map(tuple, result_df.collect())) == Counter(
        [*expected, (4, 2, False)]
    )


def test_empty_table(spark, model_path):
    assert encode_documents(make_documents_df(spark, []), model_path).count() == 0


def test_query_on_sample_tables(spark, library, medium_tables):
    docs = read_corpus_table(spark, medium_tables, "documents").collect()
    expected = {doc.doc_id: (library.encode(doc.text), True) for doc in docs}
    assert (
        collect_by_id(document_pieces(spark, medium_tables), "ids", "lossless")
        == expected
    )
