"""Text embeddings using latent semantic analysis.

Texts are TF-IDF vectors over hashed words, so the model size is independent of the vocabulary and
no word is dropped. The top singular subspace of the descriptions is computed by randomized subspace
iteration (Halko, Martinsson and Tropp, SIAM Review 2011). Words that co-occur in descriptions get
similar vectors, so two texts can be similar without sharing any words.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.ml.sparse import TermBatch, pack_blocks, sum_over_blocks
from wagelens.workspace import checkpoint

NUM_HASH_BUCKETS = 2**17


def _buckets(text_column: str) -> Column:
    words = F.regexp_extract_all(F.lower(text_column), F.lit(r"[\p{L}\p{N}]+[+#]*"), 0)
    return F.array_distinct(
        F.transform(words, lambda word: F.pmod(F.hash(word), F.lit(NUM_HASH_BUCKETS)))
    )


def _add_document_frequencies(
    total: np.ndarray, zeros: np.ndarray, block: pa.RecordBatch
) -> None:
    np.add.at(total[:, 0], TermBatch(block["terms"]).terms, 1.0)


def _add_gram_product(
    rarities: np.ndarray, total: np.ndarray, basis: np.ndarray, block: pa.RecordBatch
) -> None:
    """Add ``A.T @ A @ basis`` to ``total``, where A holds a block's L2-normalized TF-IDF vectors."""
    batch = TermBatch(block["terms"])
    values = rarities[batch.terms]
    values = values / np.sqrt(np.bincount(batch.rows, values**2))[batch.rows]
    batch.add_transposed_times(total, batch.times(basis, values), values)


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the column space, with zero columns if rank-deficient."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    is_nonzero = eigenvalues > 1e-12 * eigenvalues.max()
    return matrix @ (
        eigenvectors * is_nonzero / np.sqrt(np.where(is_nonzero, eigenvalues, 1))
    )


def fit_word_vectors(
    texts: DataFrame, dimensions: int, passes: int, seed: int
) -> np.ndarray:
    """Fit an IDF-weighted vector per hash bucket. Buckets unused by any ``text`` get zeros."""
    blocks = checkpoint(pack_blocks(texts.select(_buckets("text").alias("terms"))))
    doc_freq = sum_over_blocks(
        blocks, _add_document_frequencies, np.zeros((NUM_HASH_BUCKETS, 1))
    ).ravel()
    idf = np.log((texts.count() + 1) / (doc_freq + 0.5))
    basis = (
        np.random.default_rng(seed).standard_normal((NUM_HASH_BUCKETS, dimensions))
        * (doc_freq > 0)[:, None]
    )
    for _ in range(passes):
        basis = _orthonormalize(
            sum_over_blocks(blocks, partial(_add_gram_product, idf), basis)
        )
    return (basis * idf[:, None]).astype(np.float32)


def embed(text_column: str, word_vectors: np.ndarray) -> Column:
    """Embed a non-null text as the sum of the vectors of its distinct words."""

    @F.arrow_udf("array<double>")
    def sum_word_vectors(terms: pa.Array) -> pa.Array:
        sums = TermBatch(terms).times(word_vectors, 1.0)
        return pa.ListArray.from_arrays(
            np.arange(len(sums) + 1) * sums.shape[1], sums.ravel()
        )

    return sum_word_vectors(_buckets(text_column))
