"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
from collections.abc import Callable
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickwin.llm.arrays import build_list_array, lengths_to_offsets
from tickwin.llm.corpus import cache_per_worker
from tickwin.llm.words import WordCache, split_on_byte_pairs

# A tokenizer pipeline that drops whitespace and separates letters, digits and other characters.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_WORDS_PER_CALL = 2_000


class TextEncoder:
    """Encodes a batch of texts as token ids, without adding special tokens.

    If the tokenizer handles words independently, each word is encoded once and cached.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = (
            WordCache(self._encode_words)
            if _supports_per_word_encoding(tokenizer_json)
            else None
        )
        self._is_cut = np.zeros((256, 256), bool)
        self._is_cut[:, list(b" \n")] = True
        self._is_cut[np.ix_(list(ascii_letters.encode()), list(b".,"))] = True

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._by_word is None:
            encodings = (
                self._tokenizer.encode(text.as_py(), add_special_tokens=False)
                for text in texts
            )
            return pa.array(
                (encoding.ids for encoding in encodings), pa.list_(pa.int32())
            )
        words = split_on_byte_pairs(texts, self._is_cut)
        trimmed = pc.ascii_ltrim(words.distinct, " \n")
        normalized = pc.if_else(
            pc.ascii_is_alpha(trimmed), pc.ascii_lower(trimmed), trimmed
        ).dictionary_encode()
        return words.spell_out(
            self._by_word(normalized.dictionary).take(normalized.indices)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, skipping preprocessing for lowercase ASCII letters, where it is a no-op."""
        is_alpha = pc.ascii_is_alpha(words).to_numpy(zero_copy_only=False)
        tokens_per_word = map(
            self._tokenizer.model.tokenize, words.filter(is_alpha).to_pylist()
        )
        alpha_ids = pa.array(
            [[token.id for token in tokens] for tokens in tokens_per_word],
            pa.list_(pa.int32()),
        )
        all_ids = pa.concat_arrays(
            [self._through_all_steps(words.filter(~is_alpha)), alpha_ids]
        )
        return all_ids.take(is_alpha.argsort(kind="stable").argsort())

    def _through_all_steps(self, words: pa.Array) -> pa.ListArray:
        ids = [np.zeros(0, np.int32)]
        counts = [np.zeros(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return build_list_array(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], TextEncoder]:
    """Broadcast a tokenizer and return a getter for its encoder. Only the driver needs the file."""
    return cache_per_worker(
        spark, TextEncoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )


def _supports_per_word_encoding(tokenizer_json: str) -> bool:
    """Check that no token can span a space, or a letter followed by a period or comma."""
    config = json.loads(tokenizer_json)
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and not any(
            token.isalpha() or set(token) & set(" \n.,") for token in added_tokens
        )
    )
