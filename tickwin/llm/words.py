"""Tokenize and dictionary-encode batches of text, so expensive work runs once per distinct word."""

from collections.abc import Callable
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickwin.llm.arrays import (
    bytes_and_offsets,
    build_list_array,
    lengths_to_offsets,
    build_string_array,
)

# Whitespace and punctuation from Latin-1, the General Punctuation block and East Asian scripts.
_UNICODE_PUNCTUATION = (
    r"[\x{A0}¡«·»¿\x{2000}-\x{200B}\x{2010}-\x{205F}\x{3000}-\x{3003}，！？]"
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def spell_out(self, lists_by_word: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate the lists for each text's words."""
        expanded = lists_by_word.take(self.codes)
        return build_list_array(
            expanded.values, expanded.offsets.to_numpy()[self.offsets]
        )


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.values.dictionary_encode()
    is_word = pc.binary_length(token_lists.values).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets
    )


def extract_normalized_words(texts: pa.Array, extra_chars: str = "") -> TokenizedTexts:
    """Extract lowercase, punctuation-free words, limiting ASCII to letters and ``extra_chars``."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    data, offsets = bytes_and_offsets(normalized)
    allowed_bytes = (ascii_lowercase + extra_chars).encode()
    translation_table = bytes(
        byte if byte > 127 or byte in allowed_bytes else 32 for byte in range(256)
    )
    return split_on_whitespace(
        build_string_array(
            data.tobytes().translate(translation_table), offsets, pa.string()
        )
    )


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of all strings, and each string's length."""
    utf32_bytes = bytes_and_offsets(strings)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(strings).to_numpy().astype(
        np.int64
    )


def split_on_byte_pairs(texts: pa.Array, is_boundary: np.ndarray) -> TokenizedTexts:
    """Split between adjacent bytes ``a``, ``b`` where ``is_boundary[a, b]``, keeping all bytes."""
    data, offsets = bytes_and_offsets(texts)
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = is_boundary.ravel()[(data[:-1].astype(np.uint16) << 8) | data[1:]]
    is_start[offsets] = True
    token_offsets = np.flatnonzero(is_start)
    encoded = build_string_array(data, token_offsets, pa.string()).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(token_offsets, offsets),
    )


def lookup_indices(table: pa.Array, distinct_values: pa.Array) -> np.ndarray:
    """Return each value's index in the larger ``table``, or -1. Hashes only the smaller side."""
    value_indices = (
        pc.index_in(table, value_set=distinct_values).fill_null(-1).to_numpy()
    )
    matched_rows = np.flatnonzero(value_indices >= 0)
    table_indices = np.full(len(distinct_values), -1)
    table_indices[value_indices[matched_rows]] = matched_rows
    return table_indices


class WordCache:
    """Caches an expensive per-word function for the first ``capacity`` words seen."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 1_000_000
    ):
        self._compute = compute
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        distinct_words = distinct_words.cast(pa.string())
        indices = lookup_indices(self._words, distinct_words)
        cache_misses = distinct_words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(cache_misses))
        results = pa.concat_arrays([self._results, self._compute(cache_misses)])
        if len(self._words) < self._capacity:
            self._words, self._results = (
                pa.concat_arrays([self._words, cache_misses]),
                results,
            )
        return results.take(indices)
