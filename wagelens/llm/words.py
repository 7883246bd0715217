"""Vectorized word tokenization and hashing for Arrow text batches, with no per-word Python loop."""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Target bytes of text that a task processes at a time. A longer text is never split.
CHUNK_BYTES = 2**20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def build_byte_classes(*patterns: bytes) -> bytes:
    """Map each byte to the 1-based index of the first matching pattern, or 0 if none matches."""
    return bytes(
        next(
            (
                n
                for n, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


NON_WHITESPACE_CLASSES = build_byte_classes(rb"[^\x20\x09-\x0D]")


def _chunk_bounds(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    yield from pairwise(
        [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(texts)]
    )
    # Python workers are reused across tasks, so release scratch memory before going idle.
    pa.default_memory_pool().release_unused()


def chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each slice has about ``size`` bytes in its ``text`` column."""
    for batch in batches:
        for start, stop in _chunk_bounds(batch["text"], size):
            yield batch[start:stop]


def map_texts(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column in chunks. Nulls are passed as empty strings."""

    def apply(texts: pa.Array) -> pa.Array:
        bounds = _chunk_bounds(texts, CHUNK_BYTES)
        return pa.concat_arrays([func(texts[start:stop]) for start, stop in bounds])

    return F.arrow_udf(apply, return_type)(F.coalesce("text", F.lit("")))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, treating nulls as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def replace_symbols_with_spaces(texts: pa.Array) -> pa.Array:
    """Replace each non-ASCII, non-word character with a space, preserving code point offsets."""
    return pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pN\pM]", " ")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given sizes, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection where each input bit affects all bits."""
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MIX)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_MIX)
    return values ^ (values >> 31)


class RollingHash:
    """Constant-time polynomial hashing of any slice of a sequence of unsigned values."""

    def __init__(self, values: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(values), _GOLDEN, np.uint64))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(values * powers)]
        )
        self._inverses = np.cumprod(
            np.full(len(values) + 1, pow(_GOLDEN, -1, 2**64), np.uint64)
        )

    def between(
        self, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        return (self._sums[stops] - self._sums[starts]) * self._inverses[starts]


def hash_strings(strings: pa.Array) -> np.ndarray:
    data, bounds = utf8_bytes(strings)
    return mix64(RollingHash(data + np.uint16(1)).between(bounds[:-1], bounds[1:]))


class WordSequence:
    """The words of a batch of texts, flattened. A word is a run of bytes of one non-zero class.

    Words are dictionary-encoded: ``codes`` indexes into ``vocabulary``, so anything that depends
    only on spelling is computed once. Text ``i`` covers words ``bounds[i]:bounds[i + 1]``.
    ``starts`` and ``stops`` are byte offsets.
    """

    def __init__(
        self, texts: pa.Array, class_table: bytes = NON_WHITESPACE_CLASSES
    ) -> None:
        self._data, self._text_bounds = utf8_bytes(texts)
        byte_classes = np.frombuffer(
            self._data.tobytes().translate(class_table), np.uint8
        )
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[self._text_bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        runs = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(self._data)
        )
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
        encoded = runs.take(word_runs).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy().astype(np.intp)
        self.starts = boundaries[word_runs]
        self.stops = boundaries[word_runs + 1]
        self.kinds = byte_classes[self.starts]
        self.bounds = np.searchsorted(self.starts, self._text_bounds)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def breaks(self) -> np.ndarray:
        """Return a mask of the words that start a text, with a true sentinel after the last word."""
        is_break = np.zeros(len(self.codes) + 1, bool)
        is_break[self.bounds] = True
        return is_break

    def code_points(self, offsets: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets relative to the start of each text."""
        continuations = np.flatnonzero(self._data >> 6 == 0b10)
        text_starts = self._text_bounds[text_indices]
        skipped = np.searchsorted(continuations, offsets) - np.searchsorted(
            continuations, text_starts
        )
        return offsets - text_starts - skipped
