"""An adaptive context-mixing range coder for one block of token ids.

A block is split into lanes processed in lockstep, so NumPy can vectorize each step across them.
Each lane has its own range coder. All lanes share one model, which is reset for every block.
The arithmetic is exact, so decoding is deterministic across machines.
"""

import struct
import zlib

import numpy as np

from shelfmart.llm.arrays import lengths_to_offsets

MAX_ID = 2**20 - 1

_MAX_LANES = 4096
_MIN_STEPS = 256
_WEIGHT_BITS = 8
_ORDER_2_SLOTS = 2**18
# Renormalization threshold: a lane emits a 32-bit digit when its range falls below this.
_MIN_RANGE = 2**31
_FULL_RANGE = 2**63 - 1
_DIGIT = 2**32 - 1
# Token count, lane count, and byte size of the compressed lane lengths and alphabet.
_HEADER = "<QII"

# Mixer contexts: the confidence (0 to 3) of each of the two predictions, and whether they agree.
_SITUATIONS = 32


def _lookup_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Look up `indices` in wrap mode, which is twice as fast as the bounds-checked mode."""
    return table.take(indices, mode="wrap")


class _ContextMixingModel:
    """A mixture of three predictors of each lane's next symbol.

    Order 0 uses the symbol frequencies seen so far. Orders 1 and 2 predict the symbol that usually
    follows the previous one or two symbols, weighted by their hit rates in the same mixer context.
    A symbol's interval is its weighted order-0 frequency plus the mass of any matching predictions.
    """

    def __init__(self, alphabet_size: int, steps: int, lanes: int):
        self.slot_bits = max(16, (alphabet_size - 1).bit_length() + 2)
        self.bits = self.slot_bits + _WEIGHT_BITS
        self.symbols = np.zeros((steps, lanes), np.int32)
        self._outcomes = np.zeros((steps, lanes), np.uint8)
        self._step = self._learned = 0
        self._symbol_counts = np.ones(alphabet_size, np.int64)
        self._outcome_counts = np.tile([8, 1, 1, 0], (_SITUATIONS, 1))
        # Each entry is packed as 4 * predicted symbol + confidence.
        self._tables = np.zeros(alphabet_size, np.int32), np.zeros(
            _ORDER_2_SLOTS, np.int32
        )
        self._contexts = np.zeros(lanes, np.intp), np.zeros(lanes, np.intp)
        self._learn()
        self._predict()

    def _learn(self) -> None:
        """Update the order-0 frequencies and the mixing weights."""
        new_steps, self._learned = slice(self._learned, self._step), self._step
        counts = self._symbol_counts
        outcomes = self._outcome_counts
        counts += np.bincount(self.symbols[new_steps].ravel(), minlength=counts.size)
        outcomes.ravel()[:] += np.bincount(
            self._outcomes[new_steps].ravel(), minlength=outcomes.size
        )

        freqs = 1 + counts * (2**self.slot_bits - counts.size) // counts.sum()
        self._shares, self._below = freqs.astype(np.int32), lengths_to_offsets(
            freqs
        ).astype(np.int32)
        self._symbol_of_slot = None

        hits = np.stack([outcomes[:, 1], outcomes[:, 2] + outcomes[:, 3]])
        weights = hits * (2**_WEIGHT_BITS - 1) // outcomes.sum(axis=1)
        self._order_0_weights = (2**_WEIGHT_BITS - weights.sum(axis=0)).astype(np.int32)
        self._guess_masses = (weights << self.slot_bits).astype(np.int32)

    def _predict(self) -> None:
        self._entries = [
            _lookup_unchecked(table, ctx)
            for table, ctx in zip(self._tables, self._contexts)
        ]
        self._guesses = [entry >> 2 for entry in self._entries]
        self._trusts = [entry.astype(np.uint8) & 3 for entry in self._entries]
        agree = self._guesses[0] == self._guesses[1]
        self._situation = (
            self._trusts[0] * 8 + self._trusts[1] * 2 + agree.view(np.uint8)
        )
        mixer_context = self._situation.astype(np.intp)
        self._weight = _lookup_unchecked(self._order_0_weights, mixer_context)
        self._masses = [
            _lookup_unchecked(masses, mixer_context) for masses in self._guess_masses
        ]

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each point."""
        if self._symbol_of_slot is None:
            symbols = np.arange(len(self._shares), dtype=np.int32)
            self._symbol_of_slot = np.repeat(symbols, self._shares)
        (pred1, pred2), (pred1_mass, pred2_mass) = self._guesses, self._masses
        is_pred1_first = pred1 <= pred2
        pred1_start = (
            self._weight * _lookup_unchecked(self._below, pred1)
            + pred2_mass * ~is_pred1_first
        )
        pred2_start = (
            self._weight * _lookup_unchecked(self._below, pred2)
            + pred1_mass * is_pred1_first
        )
        # Subtracting the prediction mass below a point maps it back to the order-0 scale.
        mass_below = np.minimum(
            np.maximum(points, pred1_start) - pred1_start, pred1_mass
        )
        mass_below += np.minimum(
            np.maximum(points, pred2_start) - pred2_start, pred2_mass
        )
        return _lookup_unchecked(
            self._symbol_of_slot, (points - mass_below) // self._weight
        )

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's interval (start, width) out of 2 ** `bits` and update the model."""
        start = self._weight * _lookup_unchecked(
            self._below, indices := symbols.astype(np.intp)
        )
        width = self._weight * _lookup_unchecked(self._shares, indices)
        outcome = self._situation * 4
        new_entry = symbols << 2
        for order, (prediction, mass) in enumerate(zip(self._guesses, self._masses)):
            entry = self._entries[order]
            confidence = self._trusts[order]
            hit = prediction == symbols
            start += mass * (prediction < symbols)
            width += mass * hit
            outcome += hit.view(np.uint8) * (order + 1)
            # Hits raise confidence and misses lower it; zero-confidence predictions are replaced.
            entry += (new_entry - entry) * (confidence == 0)
            entry += (hit & (confidence < 3)).view(np.int8) - (
                ~hit & (confidence > 0)
            ).view(np.int8)
            self._tables[order][self._contexts[order]] = entry

        self.symbols[self._step], self._outcomes[self._step] = symbols, outcome
        self._contexts = indices, (self._contexts[0] * 40_503 + indices) & (
            _ORDER_2_SLOTS - 1
        )
        self._step += 1
        if 2 * self._step > 3 * self._learned:
            self._learn()
        self._predict()
        return start, width


def _accumulate_digits(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build each lane's code by adding its two-digit sums, offset by one digit, with carry."""
    sums = np.insert(sums, np.cumsum(lengths), 0)
    digits = sums >> 32
    digits[1:] += sums[:-1] & _DIGIT
    overflow_idx = np.flatnonzero(digits > _DIGIT)
    while len(overflow_idx):
        digits[overflow_idx] -= _DIGIT + 1
        digits[overflow_idx - 1] += 1
        overflow_idx = overflow_idx[digits[overflow_idx - 1] > _DIGIT] - 1
    return digits.astype("<u4")


def encode(ids: np.ndarray) -> bytes:
    """Compress token ids in the range 0 to `MAX_ID`."""
    if ids.min(initial=0) < 0 or ids.max(initial=0) > MAX_ID:
        raise ValueError(f"Token ids must lie between 0 and {MAX_ID}.")
    lanes = min(max(len(ids) // _MIN_STEPS, 1), _MAX_LANES)
    steps = -(-len(ids) // lanes)
    in_alphabet = np.zeros(ids.max(initial=0) + 1, bool)
    in_alphabet[0] = in_alphabet[ids] = True
    symbols = (np.cumsum(in_alphabet, dtype=np.int32) - 1)[
        np.pad(ids, (0, steps * lanes - len(ids)))
    ]

    model = _ContextMixingModel(int(in_alphabet.sum()), steps, lanes)
    low = np.zeros(lanes, np.int64)
    range_size = np.full(lanes, _FULL_RANGE)
    lows = np.zeros((steps + 1, lanes), np.int64)
    renorm_mask = np.ones((steps + 1, lanes), bool)
    for step, next_symbols in enumerate(symbols.reshape(lanes, steps).T.copy()):
        start, width = model.advance(next_symbols)
        scale = range_size >> model.bits
        np.add(low, scale * start, out=lows[step])
        range_size = scale * width
        np.less(range_size, _MIN_RANGE, out=renorm_mask[step])
        low = lows[step] * ~renorm_mask[step]
        range_size <<= renorm_mask[step].view(np.uint8) * 32
    lows[steps] = low

    lengths = renorm_mask.sum(axis=0)
    metadata = zlib.compress(
        lengths.astype("<u4").tobytes() + np.packbits(in_alphabet).tobytes()
    )
    code = _accumulate_digits(lows.T[renorm_mask.T], lengths).tobytes()
    return struct.pack(_HEADER, len(ids), lanes, len(metadata)) + metadata + code


def decode(data: bytes) -> np.ndarray:
    """Decompress the output of `encode` into little-endian uint32 token ids."""
    num_tokens, lanes, metadata_size = struct.unpack_from(_HEADER, data)
    code_start = struct.calcsize(_HEADER) + metadata_size
    metadata = zlib.decompress(data[code_start - metadata_size : code_start])
    lengths = np.frombuffer(metadata, "<u4", lanes)
    alphabet = np.flatnonzero(
        np.unpackbits(np.frombuffer(metadata, np.uint8, offset=4 * lanes))
    )
    digits = np.frombuffer(data, "<u4", offset=code_start).astype(np.int64)

    steps = -(-num_tokens // lanes)
    model = _ContextMixingModel(len(alphabet), steps, lanes)
    read_pos = lengths_to_offsets(lengths + 1)[:-1] + 1
    code = digits[read_pos - 1] << 32 | digits[read_pos]
    range_size = np.full(lanes, _FULL_RANGE)
    for _ in range(steps):
        scale = range_size >> model.bits
        points = (code.view(np.uint64) // scale.view(np.uint64)).astype(np.int32)
        start, width = model.advance(model.symbols_at(points))
        code -= scale * start
        range_size = scale * width
        renorm_lanes = np.flatnonzero(range_size < _MIN_RANGE)
        read_pos[renorm_lanes] = next_pos = (
            _lookup_unchecked(read_pos, renorm_lanes) + 1
        )
        code[renorm_lanes] = _lookup_unchecked(
            code, renorm_lanes
        ) << 32 | _lookup_unchecked(digits, next_pos)
        range_size[renorm_lanes] = _lookup_unchecked(range_size, renorm_lanes) << 32
    return alphabet.astype("<u4")[model.symbols.T.ravel()[:num_tokens]]
