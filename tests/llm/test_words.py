"""Tests for tokenization, hashing, batch chunking and label sampling."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_df, split_words
from tests.support import to_sorted_tuples
from wagelens.llm.documents import sample_labels
from wagelens.llm.words import RollingHash, WordSequence, chunks, hash_strings


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab é中🙂\n\t\u00a0"), min_size=1))
def test_words_and_offsets_match_regex_tokenizer(texts):
    words = WordSequence(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.vocabulary.take(words.codes).to_pylist() == expected
    text_indices = words.text_numbers()
    starts, stops = (
        words.code_points(offsets, text_indices)
        for offsets in (words.starts, words.stops)
    )
    assert [
        texts[i][start:stop]
        for i, start, stop in zip(text_indices, starts, stops, strict=True)
    ] == expected


def test_hash_depends_on_content_not_position():
    hashes = hash_strings(pa.array(["ab", "ba", "", "\0", "ab"]))
    assert hashes[0] == hashes[4] and len(set(hashes)) == 4
    rolling_hash = RollingHash(np.array([5, 6, 7, 5, 6], np.uint64))
    first, middle, last = rolling_hash.between(np.array([0, 1, 3]), np.array([2, 3, 5]))
    assert first == last != middle


def test_chunks_preserve_rows_and_limit_batch_size():
    texts = ["x" * 30, None, "", "y" * 500, *["z" * 40] * 9]
    batches = list(chunks([pa.record_batch({"text": texts})], size=100))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert max(len(batch) for batch in batches) <= 3


def test_sample_labels_limits_rows_and_resolves_conflicts(spark):
    labels_df = create_df(
        spark, "doc_id long, label int", [(1, 0), (1, 1), (2, None), (None, 1), (3, 0)]
    )
    assert to_sorted_tuples(sample_labels(labels_df, 10)) == [(1, True), (3, False)]
    large_df = spark.range(5000).selectExpr("id AS doc_id", "id % 2 AS label")
    sampled_rows = to_sorted_tuples(sample_labels(large_df, 100))
    assert len(sampled_rows) == 100 and sampled_rows == to_sorted_tuples(
        sample_labels(large_df.repartition(3), 100)
    )
