"""Context-aware scoring of abuse lexicon matches.

Terms in quotes or reported speech are down-weighted because they are mentioned rather than used.
Terms directed at the reader are up-weighted.
"""

from dataclasses import dataclass, field
from string import digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickwin.llm.levenshtein import LexiconTrie
from tickwin.llm.words import WordCache, TokenizedTexts, extract_normalized_words

QUOTE = '"'

# Cue words for reported speech and second-person address in English, German, French and Spanish.
REPORTED_SPEECH_CUES = (
    "said says called calls wrote writes quoted word term insult sagte nannte schrieb wort "
    "dit écrit traité mot dijo llamó escribió palabra"
).split()
SECOND_PERSON_CUES = "you your yourself dich dir bist tu toi vous eres tú usted".split()


@dataclass(frozen=True)
class ContextSettings:
    """Context window radius in words, and the weight multiplier for each type of cue."""

    words: int = 8
    quoted: float = 0.15
    reported: float = 0.5
    addressed: float = 1.5


@dataclass(frozen=True)
class Lexicon:
    """Lowercase terms mapped to their (exact match, fuzzy match) weights."""

    weights: dict[str, tuple[float, float]]
    context: ContextSettings = field(default_factory=ContextSettings)


class TermMatches(NamedTuple):
    """Row index, batch-wide token position, term index and edit distance of each lexicon match."""

    row: np.ndarray
    place: np.ndarray
    term: np.ndarray
    edits: np.ndarray


def tokenize_with_quotes(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts, preserving digits (for leetspeak) and emitting quotation marks as tokens."""
    return extract_normalized_words(
        pc.replace_substring_regex(texts, '["“”„«»]', f" {QUOTE} "), digits + QUOTE
    )


class AbuseScorer:
    """Scores batches of texts against a lexicon, caching the lookup for each word."""

    def __init__(
        self, weights: dict[str, tuple[float, float]], context: dict[str, float]
    ):
        self._closest = WordCache(LexiconTrie(list(weights)).closest)
        self._weights = np.array(list(weights.values())).reshape(-1, 2)
        self._context = ContextSettings(**context)

    def hits(self, tokens: TokenizedTexts) -> TermMatches:
        terms, edits = (
            column.to_numpy() for column in self._closest(tokens.distinct).flatten()
        )
        positions = np.flatnonzero((terms >= 0)[tokens.codes])
        codes = tokens.codes[positions]
        rows = np.searchsorted(tokens.offsets, positions, "right") - 1
        return TermMatches(rows, positions, terms[codes], edits[codes])

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return four log1p-scaled features per text: total exact match weight, total fuzzy match
        weight, maximum weight in any context window, and token count."""
        tokens = tokenize_with_quotes(texts)
        matches = self.hits(tokens)
        is_fuzzy = (matches.edits > 0).astype(int)
        weights = self._weights[matches.term, is_fuzzy] * self._context_factors(
            tokens, matches
        )
        bounds = np.searchsorted(matches.place, self._windows(tokens, matches))
        window_weights = np.diff(np.append(0, np.cumsum(weights))[bounds], axis=0)[0]

        raw_features = np.zeros((len(texts), 4))
        np.add.at(raw_features, (matches.row, is_fuzzy), weights)
        np.maximum.at(raw_features[:, 2], matches.row, window_weights.round(9))
        raw_features[:, 3] = np.diff(tokens.offsets)
        return np.log1p(raw_features)

    def _windows(self, tokens: TokenizedTexts, matches: TermMatches) -> np.ndarray:
        """Return the start and stop of each match's context window, clipped to its text."""
        relative_bounds = np.array([[-self._context.words], [self._context.words + 1]])
        return np.clip(
            matches.place + relative_bounds,
            tokens.offsets[matches.row],
            tokens.offsets[matches.row + 1],
        )

    def _context_factors(
        self, tokens: TokenizedTexts, matches: TermMatches
    ) -> np.ndarray:
        start, stop = self._windows(tokens, matches)

        def count_cues(cues: list[str]) -> np.ndarray:
            """Count cues before the window, from its start to the match, and in the rest of it."""
            is_cue = pc.is_in(tokens.distinct, pa.array(cues)).to_numpy(
                zero_copy_only=False
            )
            bounds = [tokens.offsets[matches.row], start, matches.place, stop]
            return np.diff(
                np.searchsorted(np.flatnonzero(is_cue[tokens.codes]), bounds), axis=0
            )

        prior_quotes, left_quotes, right_quotes = count_cues([QUOTE])
        # Require a quote in the window, so an unclosed one cannot down-weight the rest of the text.
        is_quoted = ((prior_quotes + left_quotes) % 2 == 1) & (
            left_quotes + right_quotes > 0
        )
        is_reported = count_cues(REPORTED_SPEECH_CUES)[1] > 0
        is_addressed = (
            count_cues(SECOND_PERSON_CUES)[1:].any(axis=0) & ~is_quoted & ~is_reported
        )
        context = self._context
        return (
            context.quoted**is_quoted
            * context.reported**is_reported
            * context.addressed**is_addressed
        )
