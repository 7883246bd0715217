"""Wavelet matrix: a sequence stored as bit planes that support access, rank and select queries.

See Claude, Navarro and Ordóñez, "The wavelet matrix" (Information Systems, 2015). Plane 0 holds the
most significant bit of every symbol. The symbols are then stably partitioned, zeros before ones,
and the next plane holds their next bit. After the last plane, equal symbols are contiguous and in
their original order.
"""

import numpy as np
import pyarrow as pa

from wagelens.llm.words import sizes_to_offsets


def _pieces(values: np.ndarray) -> list[np.ndarray]:
    """Split an array into chunks, for NumPy calls that use 8 bytes of scratch memory per value."""
    return np.array_split(values, len(values) // 2**17 + 1)


class BitPlane:
    """A bit vector in little-endian 64-bit words, with a cumulative popcount at every word."""

    def __init__(self, words: np.ndarray, length: int) -> None:
        self._words, self._length = words, length
        self._ones_before = sizes_to_offsets(np.bitwise_count(words))
        self.zeros = length - int(self._ones_before[-1])

    def unpack(self) -> np.ndarray:
        bits = np.unpackbits(
            self._words.view(np.uint8), count=self._length, bitorder="little"
        )
        return bits.view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        word_indices = positions >> 6
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_mask
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ``ranks``."""
        ones = self._ones_before
        prefix_counts = ones if bit else 64 * np.arange(len(ones)) - ones
        word_indices = np.searchsorted(prefix_counts, ranks, side="right") - 1
        remaining_bits = (
            self._words[word_indices] if bit else ~self._words[word_indices]
        )
        ranks = ranks - prefix_counts[word_indices]
        positions = 64 * word_indices
        for half_width in (32, 16, 8, 4, 2, 1):
            lower_count = np.bitwise_count(
                remaining_bits & np.uint64(2**half_width - 1)
            )
            in_upper_half = ranks >= lower_count
            ranks = ranks - in_upper_half * lower_count
            positions = positions + in_upper_half * half_width
            remaining_bits = np.where(
                in_upper_half, remaining_bits >> half_width, remaining_bits
            )
        return positions

    def descend(self, bits: np.ndarray | bool, positions: np.ndarray) -> np.ndarray:
        """Map the ``positions`` of symbols with the given ``bits`` to the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletMatrix:
    """A sequence of token ids. A symbol is a token's index in ``alphabet``, most frequent first.

    This encoding needs only enough planes for the tokens present, and leaves the top planes mostly
    zero, so they compress well with a general-purpose codec.
    """

    def __init__(
        self, length: int, alphabet: np.ndarray, packed: bytes | pa.Buffer
    ) -> None:
        self.length = length
        self.alphabet = alphabet
        self.packed = packed
        words = np.frombuffer(packed, "<u8").reshape(-1, length // 64 + 1)
        self._planes = [BitPlane(plane, length) for plane in words]

    @classmethod
    def of(cls, tokens: np.ndarray) -> "WaveletMatrix":
        vocab_size = tokens.max() + 1
        counts = sum(
            np.bincount(chunk, minlength=vocab_size) for chunk in _pieces(tokens)
        )
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols = np.concatenate([token_to_symbol[chunk] for chunk in _pieces(tokens)])
        planes = []
        for shift in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            bits = symbols & (1 << shift) != 0
            packed = np.packbits(bits, bitorder="little").tobytes()
            planes.append(packed.ljust(8 * (len(tokens) // 64 + 1), b"\0"))
            zeros = map(np.compress, _pieces(~bits), _pieces(symbols))
            symbols = np.concatenate(
                [*zeros, *map(np.compress, _pieces(bits), _pieces(symbols))]
            )
        return cls(len(tokens), alphabet.astype(np.int32), b"".join(planes))

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, last plane first."""
        symbols = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self._planes)):
            bits = plane.unpack()
            restored = np.empty_like(symbols)
            restored[np.flatnonzero(~bits)] = symbols[: plane.zeros]
            restored[np.flatnonzero(bits)] = symbols[plane.zeros :] | (1 << shift)
            symbols = restored
        return self.alphabet[symbols]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at ``positions``."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.at(positions)
            symbols = 2 * symbols + bits
            positions = plane.descend(bits, positions)
        return self.alphabet[symbols]

    def _run(self, token: int, start: int, stop: int) -> range:
        """Map a token's occurrences in ``[start, stop)`` to their range after the last plane."""
        matches = np.flatnonzero(self.alphabet == token)
        if len(matches) == 0:
            return range(0)
        bounds = np.clip([start, stop], 0, self.length)
        for shift, plane in zip(
            reversed(range(len(self._planes))), self._planes, strict=True
        ):
            bounds = plane.descend(matches[0] >> shift & 1 == 1, bounds)
        return range(*bounds)

    def count(self, token: int, start: int, stop: int) -> int:
        """Count the occurrences of ``token`` in ``[start, stop)``."""
        return len(self._run(token, start, stop))

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        run = self._run(token, 0, self.length)
        positions = np.arange(run.start, run.stop)
        for plane in reversed(self._planes if run else []):
            bit = positions[0] >= plane.zeros
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions
