import random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpora import replace_random_words, random_text
from tickwin.llm.corpus import tokenizer_file
from tickwin.operators import skew
from tickwin.workspace import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, verdict int, salt int"


def write_corpus(spark, data_dir, texts, items):
    rows = [
        (i, text, "en" if i else None, None, len(text or ""), 0, 0) for i, text in texts
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


@pytest.fixture
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 2)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, nothing_is_small):
    rng = random.Random(20)
    first, second, third, benchmark_text, unique_prefix = (
        random_text(rng, size) for size in (200, 200, 200, 15, 100)
    )
    texts = [
        first,
        first,
        replace_random_words(rng, first, 1),
        second,
        f"{unique_prefix}|{second[:300]}",
    ]
    texts += [f"{third} {benchmark_text}", None, "", "12 34"]
    docs = write_corpus(spark, tmp_path, enumerate(texts), [benchmark_text])
    ids_per_stage, schema = [], docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        ids_per_stage.append(sorted(row.doc_id for row in docs.collect()))

    assert ids_per_stage == [
        [0, 1, 2, 3, 4, 5],
        [0, 3, 4, 5],
        [0, 3, 4, 5],
        [0, 3, 4],
        [0, 3, 4],
    ]
    processor = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    decoded = {
        row.doc_id: processor.decode(row.ids)
        for row in docs.filter("lossless").collect()
    }
    assert decoded == {0: first, 3: second, 4: f"{unique_prefix}|"}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
