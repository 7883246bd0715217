"""Test that Golay bucket keys miss no near-duplicate pairs and clusters match brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
    generate_text,
    read_sample_rows,
    create_df,
    split_words,
)
from tests.support import sample_dir, to_sorted_tuples
from wagelens.llm.golay import find_nearby_codewords
from wagelens.llm.queries import near_copy_groups
from wagelens.llm.simhash import NearDuplicateClusters, link_fingerprints


def reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[n : n + 4]), 42) for n in shingle_starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def cluster_fingerprints(fingerprints):
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints, [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= 4]
    )


def brute_force_clusters(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    clusters = cluster_fingerprints([value for _, value in fingerprints])
    for doc_id, value in fingerprints:
        member_ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in clusters[value] and other_id is not None
        ]
        yield doc_id, f"{value:016x}", min(member_ids, default=None)


def test_words_within_hamming_distance_two_share_bucket_key():
    # The code is linear, so testing one representative of each of its 2,048 cosets is enough.
    def get_bucket_keys(words):
        return set(
            zip(*map(np.ndarray.tolist, find_nearby_codewords(words)), strict=True)
        )

    words = np.arange(2048) + (0b101101 << 15)
    original_keys = get_bucket_keys(words)
    assert set(np.bincount([word for word, _ in original_keys])) == {1, 6}
    for first_bit, second_bit in combinations(range(24), 2):
        flipped_words = words ^ (1 << first_bit | 1 << second_bit) % 2**23
        assert len(
            {word for word, _ in original_keys & get_bucket_keys(flipped_words)}
        ) == len(words)


def test_connected_components_match_brute_force_with_skewed_buckets(spark, at_scale):
    rng = random.Random(0)

    def flip_random_bits(value, num_bits):
        return (
            value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))
        ) % 2**64

    centres = [rng.getrandbits(64) for _ in range(700)]
    fingerprints = {
        *centres,
        *(
            flip_random_bits(centre, 4 + (n % 5 == 0))
            for n, centre in enumerate(centres)
        ),
    }
    fingerprints |= {
        flip_random_bits(centres[0], rng.randint(1, 7)) for _ in range(700)
    }
    fingerprints = [value - 2**63 for value in fingerprints]
    edges_df = link_fingerprints(
        create_df(spark, "fingerprint long", zip(fingerprints)), tile_size=64
    )
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == cluster_fingerprints(fingerprints)


def test_sample_data_matches_brute_force(spark):
    expected = sort_nulls_first(
        brute_force_clusters(read_sample_rows("sf0.001", "documents", "doc_id", "text"))
    )
    assert to_sorted_tuples(near_copy_groups(spark, sample_dir("sf0.001"))) == expected


def test_keeps_one_document_per_cluster_with_edge_cases_and_large_clusters(
    spark, at_scale
):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (n, generate_text(1).upper() if n % 2 else generate_text(1))
            for n in range(100)
        ),
    ]
    rows += [
        (100 + n, f"{generate_text(2, 200)} {generate_text(n, 3)}") for n in range(60)
    ] + [(None, generate_text(1))]
    docs_df = documents(spark, rows)
    near_duplicates = NearDuplicateClusters(docs_df)
    expected = sort_nulls_first(brute_force_clusters(rows))
    actual = to_sorted_tuples(near_duplicates.components())
    assert (
        sort_nulls_first(
            (n, f"{value % 2**64:016x}", cluster_id) for n, value, cluster_id in actual
        )
        == expected
    )
    deduped_df = near_duplicates.first_of_each()
    clusters = cluster_fingerprints([int(value, 16) for _, value, _ in expected])
    cluster_ids = {
        clusters[int(value, 16)]: (cluster_id,) for _, value, cluster_id in expected
    }
    assert to_sorted_tuples(deduped_df, "doc_id") == sort_nulls_first(
        cluster_ids.values()
    )
    assert deduped_df.columns == docs_df.columns
    plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert plan.count("Exchange hashpartitioning") == 2


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    assert NearDuplicateClusters(documents(spark, [])).components().isEmpty()
    with pytest.raises(ValueError, match="from 0 to 4"):
        link_fingerprints(create_df(spark, "fingerprint long", []), max_distance=5)
