"""Tokenize texts into templates, in which numbers, names and units become typed slots."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wagelens.llm.words import (
    RollingHash,
    WordSequence,
    replace_symbols_with_spaces,
    build_byte_classes,
    hash_strings,
    mix64,
)

LITERAL, NUMBER, NAME, UNIT = range(4)

# English number and unit words. Any other capitalised word is classified as a name.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
UNIT_NOUNS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile acre
    milligram gram kilogram ounce pound ton tonne milliliter liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee degree watt volt joule calorie
""".split()
OTHER_UNITS = """
    inch inches foot feet mm cm m km ft mi mg g kg oz lb lbs ml sec min hr hrs mph kph
    usd eur gbp yen percent celsius fahrenheit kelvin kb mb gb
""".split()
_UNITS = [*UNIT_NOUNS, *(noun + "s" for noun in UNIT_NOUNS), *OTHER_UNITS]

_LETTER_AND_DIGIT_CLASSES = build_byte_classes(rb"[A-Za-z\x80-\xFF]", rb"[0-9]")


@dataclass(frozen=True)
class TokenizedTexts:
    """Tokens of a batch of texts, as parallel arrays of text index, token kind and token hash."""

    text_numbers: np.ndarray
    kinds: np.ndarray
    values: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and hash of each n-gram of ``size`` tokens, hashing slots by kind only."""
        rolling_hash = RollingHash(
            np.where(self.kinds == LITERAL, self.values, self.kinds)
        )
        hashes = rolling_hash.between(slice(None, -size), slice(size, None))
        starts = np.flatnonzero(
            self.text_numbers[size - 1 :] == self.text_numbers[: len(hashes)]
        )
        return starts, mix64(hashes[starts])


def tokenize_verbatim_and_template(
    texts: pa.Array,
) -> tuple[TokenizedTexts, TokenizedTexts]:
    """Return the verbatim and template tokenizations. Both ignore punctuation and whitespace.

    The verbatim form is also case-insensitive, so it still matches a copy in which names cannot be
    recognised. In the template form, adjacent words of the same kind merge into one slot, as in
    ``1,250`` or ``Mary Ann``. A name is identified by its last word, because the first may be
    capitalised only because it starts a sentence.
    """
    words = WordSequence(replace_symbols_with_spaces(texts), _LETTER_AND_DIGIT_CLASSES)
    lowercased = pc.utf8_lower(words.vocabulary)
    is_number = pc.or_(
        pc.utf8_is_numeric(lowercased), pc.is_in(lowercased, pa.array(NUMBER_WORDS))
    )
    is_unit = pc.is_in(lowercased, pa.array(_UNITS))
    is_name = pc.utf8_is_title(words.vocabulary)
    conditions = [np.asarray(condition) for condition in (is_number, is_unit, is_name)]
    kinds = np.select(conditions, [NUMBER, UNIT, NAME], LITERAL).astype(np.uint8)[
        words.codes
    ]
    token_hashes = hash_strings(lowercased)[words.codes]
    text_idx = words.text_numbers()

    is_boundary = words.breaks()
    has_gap = words.starts[1:] - words.stops[:-1] > 1
    is_boundary[1:-1] |= (kinds[1:] == LITERAL) | (kinds[1:] != kinds[:-1]) | has_gap
    boundaries = np.flatnonzero(is_boundary)
    slot_kinds = kinds[boundaries[:-1]]
    slot_hashes = token_hashes[boundaries[1:] - 1]
    multiword_idx = np.flatnonzero((np.diff(boundaries) > 1) & (slot_kinds != NAME))
    slot_hashes[multiword_idx] = RollingHash(token_hashes).between(
        boundaries[multiword_idx], boundaries[multiword_idx + 1]
    )
    return (
        TokenizedTexts(text_idx, np.zeros_like(kinds), token_hashes),
        TokenizedTexts(text_idx[boundaries[:-1]], slot_kinds, slot_hashes),
    )
