"""Test secret scanning: exact pattern matches, and random strings versus ordinary long words."""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.support import documents, create_df
from wagelens.llm.randomness import ALPHABETS, run_randomness_tests

# Synthetic test data; none of these are real credentials.
SYNTHETIC_TEXTS = [
    "🙂é PassWord' :  'hunter2.x' api_key=abcde apikey=abcdef",
    "token=token: abcdefgh secret\t=abcdefgh to\u212aen=abcdefgh",
    "AKIA" + "Z" * 15 + " xAKIA" + "A1" * 8 + " akia" + "Z" * 20,
    "token="
    + "0f" * 12
    + " "
    + "a" * 23
    + " G"
    + "12" * 20
    + "G token=AKIA"
    + "7" * 24,
]


def summarize_regex_matches(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans_by_kind = [
        [
            m.span()
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    ]
    spans = sorted(
        (start, kind, end) for kind in range(3) for start, end in spans_by_kind[kind]
    )
    serialized_spans = ",".join(
        f"{('assign', 'access', 'hex')[k]}:{start}:{end}" for start, k, end in spans
    )
    return (
        *map(len, spans_by_kind),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


@pytest.mark.parametrize("encoding", ["decimal", "hex", "base62", "base64"])
def test_random_strings_rarely_have_low_p_values(encoding):
    rng = random.Random(1)
    p_values = [
        run_randomness_tests("".join(rng.choices(ALPHABETS[encoding], k=40)))[1]
        for _ in range(2000)
    ]
    assert np.mean(np.array(p_values) < 0.02) < 0.035
