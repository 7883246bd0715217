"""Tests for a task's memory use and output size on one full block of synthetic examples."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from wagelens.ml import sparse, trees

ROWS, LENGTH, WIDTH = 40_000, 100, 1_000


@pytest.fixture(scope="module")
def packed():
    terms = (np.arange(ROWS * LENGTH) % WIDTH).astype(np.int32)
    block = pa.record_batch(
        {
            "key": np.arange(ROWS),
            "terms": pa.ListArray.from_arrays(np.arange(ROWS + 1) * LENGTH, terms),
            "label": np.arange(ROWS) % 10.0,
            "weight": np.ones(ROWS),
        }
    )
    ipc_bytes = block.schema.serialize().to_pybytes() + block.serialize().to_pybytes()
    return pa.record_batch({"block": [ipc_bytes]})


def compute_root_sums(packed):
    config = trees._GrowthConfig(
        range(2), unit=1.0, seed=0, term_share=1.0, bootstrap=True
    )
    return list(
        trees._build_level_histograms(
            trees.Trees(2, 3, 0, 0.5), config, 0, WIDTH, 4, iter([packed])
        )
    )


def test_block_emits_one_row_per_tree_and_slice(packed):
    assert sum(map(len, compute_root_sums(packed))) == 2 * 4


def test_tree_training_peak_memory_is_below_block_size(packed):
    tracemalloc.start()
    try:
        compute_root_sums(packed)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < packed.nbytes


def test_full_block_is_aggregated_in_small_chunks(spark, packed):
    def count_terms(acc, model, chunk):
        terms = chunk["terms"].flatten().to_numpy()
        if len(terms) > 200_000:
            raise MemoryError(len(terms))
        np.add.at(acc[:, 0], terms, 1.0)

    blocks_df = spark.createDataFrame(pa.table(packed))
    counts = sparse.sum_over_blocks(blocks_df, count_terms, np.zeros((WIDTH, 1)))
    assert (counts == ROWS * LENGTH / WIDTH).all()
