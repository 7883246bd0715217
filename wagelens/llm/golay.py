"""Fuzzy-matching keys for 23-bit words, based on the binary Golay code.

The code is perfect: every word is within Hamming distance 3 of exactly one of its 4,096 codewords.
Two words at distance 2 or less are both within distance 1 of some third word, and therefore within
distance 4 of the codeword it decodes to. Keying each word by the indices of all codewords within
distance 4 (either one or six) thus guarantees that any two such words share a key.
"""

from itertools import combinations

import numpy as np

from wagelens.llm.words import sizes_to_offsets, expand_runs

LENGTH, INDEX_BITS = 23, 12
_CHECK_BITS = LENGTH - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS)) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_syndrome_table() -> tuple[np.ndarray, np.ndarray]:
    """Return all error patterns of up to four bits sorted by syndrome, and per-syndrome offsets."""
    bit_masks = [1 << position for position in range(LENGTH)]
    errors = np.array(
        [sum(masks) for weight in range(5) for masks in combinations(bit_masks, weight)]
    )
    syndromes = _compute_syndromes(errors)
    return errors[np.argsort(syndromes, kind="stable")], sizes_to_offsets(
        np.bincount(syndromes)
    )


_ERRORS, _ERROR_BOUNDS = _build_syndrome_table()


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word indices and codeword indices of all pairs within Hamming distance 4."""
    syndromes = _compute_syndromes(words)
    word_indices, error_offsets = expand_runs(np.diff(_ERROR_BOUNDS)[syndromes])
    return (
        word_indices,
        (
            words[word_indices]
            ^ _ERRORS[_ERROR_BOUNDS[syndromes][word_indices] + error_offsets]
        )
        >> _CHECK_BITS,
    )
