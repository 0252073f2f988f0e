"""Parse a SentencePiece model file into the data needed for lattice encoding."""

import math
import struct
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Piece type and model type enum values from the SentencePiece protobuf schema.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2

# Append these to a serialized model to disable whitespace escaping or normalization, respectively.
KEEP_SPACES_SPEC = b"\x1a\x02\x28\x00"
IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model without user-defined or unused pieces. Pieces use literal spaces."""

    proto: bytes
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    adds_space: bool
    rewrites_text: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        proto = Path(path).read_bytes()
        model = _parse_protobuf_fields(proto)
        entries = list(map(_parse_protobuf_fields, model[1]))
        trainer, normalizer = (
            _parse_protobuf_fields(b"".join(model[field_number]))
            for field_number in (2, 3)
        )
        piece_types = [entry.get(3, [_NORMAL])[-1] for entry in entries]
        model_type = trainer.get(3, [_UNIGRAM])[-1]
        if model_type not in (_UNIGRAM, _BPE) or set(piece_types) - {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "need a unigram or BPE model without user-defined or unused pieces"
            )
        if trainer.get(24, [False])[-1]:
            raise ValueError("need a model whose pieces begin with their space")
        return cls(
            proto,
            pieces=[
                entry[1][-1].decode().replace(_SPACE_MARKER, " ") for entry in entries
            ],
            scores=[
                struct.unpack("<f", entry.get(2, [bytes(4)])[-1])[0]
                for entry in entries
            ],
            kinds=piece_types,
            is_bpe=model_type == _BPE,
            adds_space=bool(normalizer.get(3, [True])[-1]),
            rewrites_text=bool(
                normalizer.get(2, [b""])[-1] or normalizer.get(4, [True])[-1]
            ),
        )

    @property
    def unknown_id(self) -> int:
        return self.kinds.index(_UNKNOWN)

    @property
    def first_byte_id(self) -> int | None:
        """The id of byte 0 (byte ids are consecutive), or None without byte fallback."""
        return self.kinds.index(_BYTE) if _BYTE in self.kinds else None

    @property
    def unknown_score(self) -> float:
        """The unigram score of an out-of-vocabulary character."""
        return min(self.scores) - 10

    def piece_table(self) -> pa.Table:
        """Return each ``piece`` usable in segmentation, with its ``id`` and unigram ``score``.

        For BPE models, the columns from ``_build_merge_tree`` replace ``score``.
        """
        ids = self._ordinary_ids()
        if self.is_bpe:
            columns = _build_merge_tree(
                {piece: -self.scores[piece_id] for piece, piece_id in ids.items()}
            )
        else:
            columns = {
                "piece": list(ids),
                "score": [self.scores[i] for i in ids.values()],
            }
        return pa.table(
            columns | {"id": np.array([ids[p] for p in columns["piece"]], np.int32)}
        )

    def cuts(self) -> np.ndarray:
        """Return a mask of the byte pairs that are safe to split because no piece contains them."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        pairs = {
            pair
            for p in self._ordinary_ids()
            for pair in zip(p.encode(), p.encode()[1:])
        }
        for pair in pairs:
            can_split[pair] = False
        return can_split

    def surfaces(self) -> list[bytes]:
        """Return the bytes that each token id decodes to."""
        special_surfaces = {
            _CONTROL: b"",
            _UNKNOWN: " \N{DOUBLE QUESTION MARK} ".encode(),
        }
        return [
            (
                bytes.fromhex(piece[3:-1])
                if piece_type == _BYTE
                else special_surfaces.get(piece_type, piece.encode())
            )
            for piece, piece_type in zip(self.pieces, self.kinds)
        ]

    def _ordinary_ids(self) -> dict[str, int]:
        return {
            piece: i for i, piece in enumerate(self.pieces) if self.kinds[i] == _NORMAL
        }


def replace_space_markers(texts: pa.Array) -> pa.Array:
    """Replace space markers (U+2581) with spaces, matching how SentencePiece treats its input."""
    return pc.replace_substring(texts, _SPACE_MARKER, " ")


def _build_merge_tree(ranks: dict[str, float]) -> dict[str, Sequence]:
    """Compute the ``split`` offset of each piece's final merge and when that merge applies.

    It applies if the text before the split, encoded on its own, ends in the left half or in a piece
    that only consumes the left half in a later merge. In a tree where each piece's parent is its
    right half and later merges are visited first, those pieces are contiguous: their preorder
    index, ``place``, lies in ``[low, high)``.
    """
    merge_traces = {piece: _trace_merges(piece, ranks) for piece in ranks}
    priorities = {
        p: _merge_priority(merges, ranks)
        for p, merges in merge_traces.items()
        if merges is not None
    }
    final_merges = {
        piece: (merge_traces[piece] or [("", "")])[-1] for piece in priorities
    }
    children = defaultdict(list)
    for piece in sorted(priorities, key=priorities.get):
        children[final_merges[piece][1]].append(piece)

    preorder, subtree_end = {}, {}

    def visit(piece: str) -> None:
        preorder[piece] = len(preorder)
        for child in reversed(children[piece]):
            visit(child)
        subtree_end[piece] = len(preorder)

    def build_row(piece: str) -> tuple[int, ...]:
        left = final_merges[piece][0]
        # Merges with equal priority are applied left to right.
        num_earlier = bisect_right(
            children[left], priorities[piece], key=priorities.get
        )
        high = (
            preorder[children[left][num_earlier - 1]]
            if num_earlier
            else subtree_end[left]
        )
        return len(left), preorder[piece], preorder[left], high

    visit("")
    columns = np.array(list(map(build_row, priorities)), np.int32).T
    return {
        "piece": list(priorities),
        **dict(zip(("split", "place", "low", "high"), columns)),
    }


def _trace_merges(piece: str, ranks: dict[str, float]) -> list[tuple[str, str]] | None:
    """Return the (left, right) merges that build ``piece``, in order, or None if unreachable."""
    symbols, merges = list(piece), []
    while len(symbols) > 1:
        pairs = enumerate(zip(symbols, symbols[1:]))
        rank, pos = min(
            (ranks.get(left + right, math.inf), pos) for pos, (left, right) in pairs
        )
        if rank == math.inf:
            return None
        merges.append((symbols[pos], symbols[pos + 1]))
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return merges


def _merge_priority(
    merges: list[tuple[str, str]], ranks: dict[str, float]
) -> list[float]:
    """Return a sort key that orders pieces by when they are formed.

    A merge is delayed by any prerequisite merge with a larger rank.
    """
    blocking_ranks = []
    for left, right in merges:
        rank = ranks[left + right]
        blocking_ranks = [
            *(prev_rank for prev_rank in blocking_ranks if prev_rank > rank),
            rank,
        ]
    return blocking_ranks


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[tag >> 3].append(value)
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
