"""Compresses a block of token ids with an adaptive, context-mixing range coder.

Three models predict the next id. Order 0 uses the observed frequency of each id. Orders 1 and 2
each predict the id that recently followed the previous one or two ids, with a confidence counter.
Mixing weights are learned from each model's hit rate at those confidence levels. All arithmetic
uses integers so the decoder reproduces it exactly, and no state is shared between blocks.

The ids are split into lanes, each with its own range coder. All lanes share the models and advance
in lockstep, so each step takes only a few vectorized operations.
"""

import numpy as np

IDS_PER_LANE = 512

_FREQUENCY_BITS, _WEIGHT_BITS = 20, 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS

# Every id has a minimum frequency of one, so cap the alphabet to leave room for observed counts.
ID_LIMIT = 1 << (_FREQUENCY_BITS - 1)

_PAIR_SLOTS = 1 << 18
_NUM_STATES = 32

# Renormalization threshold: a coder emits 32 bits whenever its range falls below this value.
_WORD = 1 << 32


class _ContextMixer:
    """Mixes the order-0, 1 and 2 models. Context slots store ``4 * id + confidence`` (0 to 3)."""

    def __init__(self, alphabet_size: int, num_lanes: int):
        self._counts = np.zeros(alphabet_size, np.int64)
        self._tables = np.zeros(alphabet_size, np.int32), np.zeros(
            _PAIR_SLOTS, np.int32
        )
        self._contexts = np.zeros(num_lanes, np.int64), np.zeros(num_lanes, np.int64)
        # Prediction hit counts per state: neither model, order 1 only, order 2 only, both.
        self._outcomes = np.tile([4, 1, 1, 0], _NUM_STATES)
        self._unlearned: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._refresh()
        self._predict()

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and size for each lane's id in its mixed distribution."""
        start = self._base * self._starts.take(ids)
        size = self._base * self._sizes.take(ids)
        for prediction, bonus in zip(self._guesses, self._bonuses):
            start += bonus * (prediction < ids)
            size += bonus * (prediction == ids)
        return start.astype(np.uint64), size.astype(np.uint64)

    def ids_at(self, points: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each lane's point (the inverse of ``interval``)."""
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(len(self._sizes), dtype=np.int32), self._sizes
            )
        (order1_id, order2_id), (order1_bonus, order2_bonus) = (
            self._guesses,
            self._bonuses,
        )
        order1_offset = points - self._base * self._starts.take(order1_id)
        order2_offset = points - self._base * self._starts.take(order2_id)
        order1_offset -= order2_bonus * (order2_id < order1_id)
        order2_offset -= order1_bonus * (order1_id <= order2_id)
        for offset, bonus in (
            (order1_offset, order1_bonus),
            (order2_offset, order2_bonus),
        ):
            points = points - np.minimum(np.maximum(offset, 0), bonus)
        return self._id_at.take(points // self._base, mode="clip")

    def learn(self, ids: np.ndarray) -> None:
        """Update the models with each lane's last coded id and predict the next one."""
        outcome = self._state << 2
        for order, (table, context) in enumerate(zip(self._tables, self._contexts)):
            slot = self._slots[order]
            is_hit = self._guesses[order] == ids
            confidence = slot & 3
            delta = (is_hit & (confidence < 3)).view(np.int8) - (~is_hit).view(np.int8)
            table[context] = np.where(is_hit | (confidence > 0), slot + delta, ids << 2)
            outcome += is_hit.view(np.int8) << order
        ids_int64 = ids.astype(np.int64)
        pair_hash = (self._contexts[0] * 0x9E3779B1 + ids_int64 * 0x85EBCA6B) >> 13
        self._contexts = ids_int64, pair_hash & (_PAIR_SLOTS - 1)
        self._unlearned.append((ids_int64, outcome))
        self._steps += 1
        # Refresh frequencies and weights less often as they converge.
        if 2 * len(self._unlearned) >= min(self._steps, 256):
            self._refresh()
        self._predict()

    def _predict(self) -> None:
        self._slots = [
            table.take(context) for table, context in zip(self._tables, self._contexts)
        ]
        self._guesses = [slot >> 2 for slot in self._slots]
        models_agree = self._guesses[0] == self._guesses[1]
        state = ((self._slots[0] & 3) << 3) | ((self._slots[1] & 3) << 1) | models_agree
        self._state = state.astype(np.int64)
        self._base, *self._bonuses = (
            weights.take(self._state) for weights in self._weights
        )

    def _refresh(self) -> None:
        if self._unlearned:
            ids, outcomes = map(np.concatenate, zip(*self._unlearned))
            self._counts += np.bincount(ids, minlength=len(self._counts))
            self._outcomes += np.bincount(outcomes, minlength=len(self._outcomes))
            self._unlearned = []
        total = 1 << _FREQUENCY_BITS
        smoothed = 64 * self._counts + 1
        sizes = 1 + smoothed * (total - len(smoothed)) // smoothed.sum()
        sizes[sizes.argmax()] += total - sizes.sum()
        self._sizes = sizes.astype(np.int32)
        self._starts = (np.cumsum(sizes) - sizes).astype(np.int32)
        self._id_at = None

        neither, order1_only, order2_only, both = self._outcomes.reshape(
            _NUM_STATES, 4
        ).T
        samples = neither + order1_only + order2_only + both
        scale = 1 << _WEIGHT_BITS
        weight1 = (scale - 1) * order1_only // samples
        weight2 = (scale - 1) * (order2_only + both) // samples
        weights = (
            scale - weight1 - weight2,
            weight1 << _FREQUENCY_BITS,
            weight2 << _FREQUENCY_BITS,
        )
        self._weights = [weight.astype(np.int32) for weight in weights]


def compress_ids(ids: np.ndarray, alphabet_size: int) -> bytes:
    """Encode ids in ``[0, alphabet_size)`` as per-lane word counts followed by 32-bit words."""
    if (
        not 0 < alphabet_size <= ID_LIMIT
        or ids.min(initial=0) < 0
        or ids.max(initial=0) >= alphabet_size
    ):
        raise ValueError(f"ids must lie in an alphabet of at most {ID_LIMIT}")
    num_lanes, num_steps = _lane_shape(len(ids))
    padded = np.zeros(num_lanes * num_steps, np.int32)
    padded[: len(ids)] = ids
    mixer = _ContextMixer(alphabet_size, num_lanes)
    low = np.zeros(num_lanes, np.uint64)
    range_size = np.full(num_lanes, 2**64 - 1, np.uint64)
    # Word k of a lane is at k * num_lanes + lane. Its upper half accumulates carries until the end.
    words = np.zeros((num_steps + 2) * num_lanes, np.uint64)
    cursor = np.arange(num_lanes)

    for step_ids in np.ascontiguousarray(padded.reshape(num_lanes, num_steps).T):
        start, size = mixer.interval(step_ids)
        unit = range_size >> _TOTAL_BITS
        start *= unit
        low += start
        words[cursor[(low < start).nonzero()[0]] - num_lanes] += 1
        range_size = unit * size
        words[cursor] = low >> 32
        needs_renorm = range_size < _WORD
        cursor += needs_renorm * num_lanes
        shift = needs_renorm * np.uint64(32)
        low <<= shift
        range_size <<= shift
        mixer.learn(step_ids)

    words[cursor], words[cursor + num_lanes] = low >> 32, low & (_WORD - 1)
    lengths = cursor // num_lanes + 2
    rows = words.reshape(-1, num_lanes)[: lengths.max()]
    for row, prev_row in zip(rows[:0:-1], rows[-2::-1]):
        prev_row += row >> 32
    is_used = np.arange(len(rows)) < lengths[:, None]
    return lengths.astype("<u2").tobytes() + rows.astype("<u4").T[is_used].tobytes()


def decompress_ids(data: bytes, count: int, alphabet_size: int) -> np.ndarray:
    """Decode a block of ``count`` ids produced by ``compress_ids``."""
    num_lanes, num_steps = _lane_shape(count)
    lengths = np.frombuffer(data, "<u2", num_lanes).astype(np.int64)
    words = np.frombuffer(data, "<u4", offset=2 * num_lanes).astype(np.uint64)
    cursor = np.cumsum(lengths) - lengths + 2
    mixer = _ContextMixer(alphabet_size, num_lanes)
    code_offset = (words[cursor - 2] << 32) | words[cursor - 1]
    range_size = np.full(num_lanes, 2**64 - 1, np.uint64)

    decoded = np.empty((num_steps, num_lanes), np.int32)
    for step_ids in decoded:
        unit = range_size >> _TOTAL_BITS
        step_ids[:] = mixer.ids_at((code_offset // unit).astype(np.int32))
        start, size = mixer.interval(step_ids)
        code_offset -= unit * start
        range_size = unit * size
        needs_renorm = range_size < _WORD
        shift = needs_renorm * np.uint64(32)
        code_offset = (code_offset << shift) | (
            words.take(cursor, mode="clip") * needs_renorm
        )
        range_size <<= shift
        cursor += needs_renorm
        mixer.learn(step_ids)
    return decoded.T.ravel()[:count]


def _lane_shape(count: int) -> tuple[int, int]:
    """Return the number of lanes and ids per lane. Trailing lanes may need padding."""
    num_lanes = max(1, -(-count // IDS_PER_LANE))
    return num_lanes, -(-count // num_lanes)
