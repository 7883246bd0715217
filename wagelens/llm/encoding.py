"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wagelens.llm.words import WordSequence, utf8_bytes

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_STRINGS_PER_CALL, _WORDS_PER_STRING = 256, 64
# Size limit for each Python worker's cache of encoded words.
_MAX_CACHE_BYTES = 80 * 2**20


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a-z and a following full stop or comma to shrink the vocabulary."""
    data, offsets = utf8_bytes(texts)
    is_punctuation = (data[1:] == ord(".")) | (data[1:] == ord(","))
    insert_positions = (
        np.flatnonzero(
            is_punctuation & (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
        )
        + 1
    )
    buffers = offsets + np.searchsorted(insert_positions, offsets), np.insert(
        data, insert_positions, ord(" ")
    )
    return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


def _concat_in_order(
    ids: list[pa.ListArray], positions: list[np.ndarray]
) -> pa.ListArray:
    positions = np.concatenate(positions)
    order = np.empty_like(positions)
    order[positions] = np.arange(len(positions))
    return pa.concat_arrays(ids).take(order)


class Encoder:
    """Encodes full texts without adding special tokens. Only the driver reads the tokenizer file.

    With ``by_word``, each distinct word is encoded once per worker and cached, which is several
    times faster. Enable it only if the tokenizer drops whitespace and its tokens never span
    whitespace or merge a letter with the punctuation that follows it.
    """

    def __init__(
        self, spark: SparkSession, tokenizer_path: str, by_word: bool = False
    ) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Workers reuse their copy of a broadcast across tasks, so the cache inside it persists too.
        self._tokenizer_and_memo = spark.sparkContext.broadcast((tokenizer, []))
        self._by_word = by_word
        vocab = tokenizer.get_vocab()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        if suffix:
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocab.items()
                    if token.endswith(suffix)
                ]
            ] = True

    def _encode_each(self, strings: pa.Array) -> pa.ListArray:
        # Disable tokenizer threads by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, _ = self._tokenizer_and_memo.value
        strings = strings.to_numpy(zero_copy_only=False).tolist()
        ids = []
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = strings[start : start + _STRINGS_PER_CALL]
            ids += [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return pa.array(ids, _TOKEN_IDS_TYPE)

    def _encode_letters(self, words: pa.Array) -> pa.ListArray:
        """Encode alphabetic words in space-joined groups and split on end-of-word tokens.

        Falls back to encoding words individually if the tokens do not mark every word boundary.
        """
        group_offsets = np.append(
            np.arange(0, len(words), _WORDS_PER_STRING), len(words)
        )
        strings = pc.binary_join(
            pa.ListArray.from_arrays(group_offsets, words.cast(pa.string())), " "
        )
        ids = self._encode_each(strings).values
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(words):
            return self._encode_each(words)
        return pa.ListArray.from_arrays(np.append(0, word_ends), ids)

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        is_alpha = np.asarray(pc.utf8_is_alpha(words))
        alpha_indices = np.flatnonzero(is_alpha)
        other_indices = np.flatnonzero(~is_alpha)
        ids = [
            self._encode_letters(words.take(alpha_indices)),
            self._encode_each(words.take(other_indices)),
        ]
        return _concat_in_order(ids, [alpha_indices, other_indices])

    def _encode_vocabulary(self, vocabulary: pa.Array) -> pa.ListArray:
        _, cache = self._tokenizer_and_memo.value
        cache_table = pa.Table.from_batches(
            cache, pa.schema({"word": vocabulary.type, "ids": _TOKEN_IDS_TYPE})
        )
        vocab_indices = pc.index_in(cache_table["word"], vocabulary)
        cached_indices = vocab_indices.drop_null().to_numpy()
        cached_ids = cache_table["ids"].filter(vocab_indices.is_valid())
        new_indices = np.delete(np.arange(len(vocabulary)), cached_indices)
        new_words = vocabulary.take(new_indices)
        new_ids = self._encode_new(new_words)
        if cache_table.nbytes < _MAX_CACHE_BYTES:
            cache.append(pa.record_batch({"word": new_words, "ids": new_ids}))
        return _concat_in_order(
            [*cached_ids.chunks, new_ids], [cached_indices, new_indices]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and per-text offsets. Nulls are treated as empty."""
        if not self._by_word:
            ids = self._encode_each(texts.fill_null(""))
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = WordSequence(_separate_punctuation(texts))
        ids = self._encode_vocabulary(words.vocabulary).take(words.codes)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.bounds]
