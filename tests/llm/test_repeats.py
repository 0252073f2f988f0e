from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import make_documents_df
from tickwin.llm import repeats
from tickwin.llm.arrays import mix64


@pytest.mark.parametrize("fan_out", [1_024, 3], ids=["one shuffle", "three shuffles"])
def test_returns_only_duplicate_fingerprints(spark, monkeypatch, fan_out):
    def fingerprint_numeric_texts(texts):
        row_indices = np.arange(len(texts))
        return (
            mix64(texts.cast(pa.uint64()).to_numpy()),
            row_indices,
            np.full(len(texts), 7),
        )

    monkeypatch.setattr(repeats, "MOST_FAN_OUT", fan_out)
    numbers = np.random.default_rng(22).integers(-3_000, 6_000, 9_000).clip(0).tolist()
    docs = make_documents_df(spark, enumerate(map(str, numbers)))
    counts = Counter(numbers)
    duplicates_df = repeats.find_duplicate_fingerprints(
        docs, fingerprint_numeric_texts, expected=20_000_000
    )
    assert sorted(duplicates_df.collect()) == [
        (i, 7) for i, n in enumerate(numbers) if counts[n] > 1
    ]
