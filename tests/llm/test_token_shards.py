"""Test that token shards round-trip the tokenizer output and lookups match a full scan."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
    generate_text,
    read_sample_rows,
)
from tests.support import sample_dir, to_sorted_tuples
from wagelens.llm.encoding import Encoder
from wagelens.llm.queries import TOKENIZER_FILE, encode_documents, token_checksums
from wagelens.llm.token_shards import TokenShards, write_shards
from wagelens.llm.wavelet import WaveletMatrix


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_rows(rows, name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]


@settings(deadline=None, database=None)
@given(
    st.integers(1, 700),
    st.sampled_from([1, 2, 3, 255, 257, 70_000]),
    st.integers(0, 99),
)
def test_wavelet_matrix_queries_match_raw_array(length, vocab_size, seed):
    tokens = np.random.default_rng(seed).integers(0, vocab_size, length)
    source_matrix = WaveletMatrix.of(tokens)
    matrix = WaveletMatrix(length, source_matrix.alphabet, source_matrix.packed)
    assert np.array_equal(matrix.decode(), tokens)
    assert np.array_equal(matrix.access(np.arange(length)), tokens)
    for token in (tokens[0], tokens[-1], vocab_size):
        assert np.array_equal(
            matrix.occurrences(token), np.flatnonzero(tokens == token)
        )
        assert matrix.count(token, seed, 3 * seed) == np.sum(
            tokens[seed : 3 * seed] == token
        )


def test_sample_data_checksums_match_tokenizer_output(spark):
    expected, offset = [], 0
    for doc_id, token_ids in encode_rows(
        sorted(read_sample_rows("sf0.01", "documents", "doc_id", "text"))
    ):
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        offset += len(token_ids)
    assert to_sorted_tuples(token_checksums(spark, sample_dir("sf0.01"))) == expected


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_across_multiple_shards(
    spark, at_scale, tmp_path, name, by_word
):
    special_token_text = (
        "it's a.'s <|endoftext|> x<|endoftext|>y <|ENDOFTEXT|> 12,5. ΑΣ. end.,"
    )
    rows = [
        *EDGE_CASE_ROWS,
        (7, special_token_text),
        *((n, generate_text(n)) for n in range(100, 400)),
    ]
    path = str(tmp_path / "tokens")
    encoder = Encoder(spark, tokenizer_path(name), by_word)
    write_shards(documents(spark, rows), path, encoder, end_id=1, shard_tokens=2000)
    assert len(list((tmp_path / "tokens").glob("*.parquet"))) > 8

    shards = TokenShards(spark, path)
    stored_rows = shards.documents().orderBy("start").collect()
    assert sort_nulls_first(
        (row.doc_id, row.ids) for row in stored_rows
    ) == sort_nulls_first(encode_rows(rows, name))
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [*non_null_ids, None, None]
    assert [row.start for row in stored_rows[1:]] == list(
        np.cumsum([r.n_tokens for r in stored_rows[:-1]])
    )

    token_doc_pairs = [(token, row.doc_id) for row in stored_rows for token in row.ids]
    tokens = [token for token, _ in token_doc_pairs]
    assert (
        to_sorted_tuples(shards.tokens(1500, 9000))
        == list(enumerate(tokens))[1500:9000]
    )
    expected_counts = Counter(
        token for token in tokens[70:20_000] if token in (1, tokens[80])
    )
    assert (
        dict(to_sorted_tuples(shards.counts([1, tokens[80], 10**6], 70, 20_000)))
        == expected_counts
    )
    expected_occurrences = [
        (n, doc_id)
        for n, (token, doc_id) in enumerate(token_doc_pairs)
        if token == tokens[80]
    ]
    assert to_sorted_tuples(shards.occurrences(tokens[80])) == expected_occurrences


def test_handles_empty_input(spark):
    assert encode_documents(documents(spark, [])).checksums().isEmpty()
