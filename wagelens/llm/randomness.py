"""Statistical tests of whether a string is uniformly random over the alphabet of its encoding."""

import math
import string
from collections import Counter
from itertools import pairwise

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase

# Order matters: a string is assigned the first encoding whose alphabet contains all its characters.
ALPHABETS = {
    "decimal": string.digits,
    "hex": "0123456789abcdef",
    "upper_hex": "0123456789ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64url": _BASE62 + "-_",
    "token": _BASE62 + "+/-_",
}
# Ordinary words also fit these alphabets, so they require at least ``_MIN_DIGITS`` digits.
_SINGLE_CASE_ENCODINGS = ("base32", "base36", "upper_base36")
_MIN_DIGITS = 2


def infer_encoding(value: str) -> str:
    num_digits = sum(map(str.isdigit, value))
    return next(
        name
        for name, alphabet in ALPHABETS.items()
        if not value.strip(alphabet)
        and (num_digits >= _MIN_DIGITS or name not in _SINGLE_CASE_ENCODINGS)
    )


def _normal_upper_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def uniformity_test(symbols: list[int], size: int) -> float:
    """Return the p-value of Pearson's chi-squared uniformity test (Wilson-Hilferty approximation)."""
    n, variance = len(symbols), 2 / (9 * (size - 1))
    statistic = max(
        size * sum(count**2 for count in Counter(symbols).values()) / n - n, 0
    )
    return _normal_upper_tail(
        ((statistic / (size - 1)) ** (1 / 3) - 1 + variance) / math.sqrt(variance)
    )


def runs_test(symbols: list[int], size: int) -> float:
    """Return the p-value of a runs test on transitions between the two halves of the alphabet."""
    num_pairs = len(symbols) - 1
    transitions = sum((2 * a < size) != (2 * b < size) for a, b in pairwise(symbols))
    return 2 * _normal_upper_tail(
        max(abs(2 * transitions - num_pairs) - 1, 0) / math.sqrt(num_pairs)
    )


def serial_test(symbols: list[int], size: int) -> float:
    """Return the p-value of a lag-1 serial correlation test."""
    mean = (size - 1) / 2
    variance = (size**2 - 1) / 12
    lagged_product_sum = sum((a - mean) * (b - mean) for a, b in pairwise(symbols))
    return 2 * _normal_upper_tail(
        abs(lagged_product_sum) / variance / math.sqrt(len(symbols) - 1)
    )


def run_randomness_tests(value: str) -> tuple[str, float]:
    """Return the encoding of ``value`` and the p-value under the null hypothesis that it is random.

    The three tests are positively dependent, so their p-values are combined with Simes' method.
    """
    encoding = infer_encoding(value)
    alphabet = ALPHABETS[encoding]
    symbols = list(map(alphabet.index, value))
    tests = (uniformity_test, runs_test, serial_test)
    p_values = sorted(test(symbols, len(alphabet)) for test in tests)
    return encoding, min(len(p_values) * p / rank for rank, p in enumerate(p_values, 1))
