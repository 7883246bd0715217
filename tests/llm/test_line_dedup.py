"""Test line deduplication against a brute-force comparison with every earlier line."""

import random
import re
from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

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
from wagelens.llm.line_dedup import (
    DEFAULT_EDIT_BOUND,
    EditBound,
    deduplicate_lines,
    pair_consecutive_members,
    within_one_edit,
)
from wagelens.llm.queries import deduplicated_lines


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_item in left:
        prev_row, row = row, [row[0] + 1]
        for n, right_item in enumerate(right):
            row.append(
                min(
                    row[n] + 1,
                    prev_row[n + 1] + 1,
                    prev_row[n] + (left_item != right_item),
                )
            )
    return row[-1]


def is_within_edit_bound(bound, left, right):
    min_word_count, max_word_count = sorted((len(left[1]), len(right[1])))
    if max_word_count >= bound.min_words and is_within_one_edit(left[1], right[1]):
        return True
    compare_chars = (
        min_word_count < bound.min_words
        and min(len(left[0]), len(right[0])) >= bound.min_characters
    )
    return compare_chars and is_within_one_edit(left[0], right[0])


def is_within_one_edit(left, right):
    is_candidate = abs(len(left) - len(right)) <= 1 and len(set(left) ^ set(right)) <= 2
    return is_candidate and edit_distance(left, right) <= 1


def brute_force_dedup(rows, bound=DEFAULT_EDIT_BOUND):
    seen = {}
    for doc_id, text in sorted(rows):
        kept_lines = []
        removed_indices = []
        near_duplicate_count = 0
        for line_index, line in enumerate(text.split("\n")):
            content, words = line.strip(" \t\r\x0b\x0c"), split_words(line)
            is_near_duplicate = content not in seen and any(
                is_within_edit_bound(bound, (content, words), other)
                for other in seen.items()
            )
            if content and (content in seen or is_near_duplicate):
                removed_indices.append(line_index)
            else:
                kept_lines.append(line)
            seen[content], near_duplicate_count = (
                words,
                near_duplicate_count + is_near_duplicate,
            )
        yield doc_id, "\n".join(kept_lines), removed_indices, near_duplicate_count


@settings(deadline=None, database=None)
@given(st.text("ab", max_size=5), st.text("ab", max_size=5))
def test_within_one_edit_matches_edit_distance(left, right):
    assert within_one_edit(left, right) == (edit_distance(left, right) <= 1)


def test_sample_data_matches_brute_force_and_shuffles_text_once(spark, at_scale):
    deduped_df = deduplicated_lines(spark, sample_dir("sf0.001"))
    expected = list(
        brute_force_dedup(read_sample_rows("sf0.001", "documents", "doc_id", "text"))
    )
    assert sorted(map(tuple, deduped_df.collect())) == expected
    plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert len(re.findall(r"FileScan .*text#.*DataFilters: \[isnotnull", plan)) == 1


def test_handles_dense_near_duplicates_and_skewed_template(spark, at_scale):
    rng = random.Random(0)

    def generate_line():
        if rng.random() < 0.3:
            return f"page {rng.randrange(400)} of the book"
        return (
            rng.choice([" ", "  "]).join(rng.choices("abcé", k=rng.randint(0, 8)))
            + "\r"
        )

    rows = [
        (n, "\n".join(generate_line() for _ in range(rng.randint(1, 9))))
        for n in range(200)
    ]
    rows += [
        (200, "版权所有保留一切权利\n版权所有，保留一切权利\n版权所有保留全部权利")
    ]
    bound = EditBound(min_words=4, min_characters=5)
    deduped_df = deduplicate_lines(documents(spark, rows), bound)
    assert to_sorted_tuples(deduped_df) == list(brute_force_dedup(rows, bound))


def test_compares_lines_across_min_words_threshold(spark):
    # Synthetic lines with a word or space removed, or with extra spaces.
    cases = [
        (
            [
                "the old mill stands by the quiet river",
                "the old mill stands by the river",
            ],
            [1],
        ),
        (
            [
                "we sell fresh bread on every weekday",
                "we sell fresh rye bread on every weekday",
            ],
            [1],
        ),
        (
            [
                "please do not feed the ducks at all",
                "please donot feed the ducks at all",
            ],
            [1],
        ),
        (
            [
                "a bus leaves thetown twice an hour",
                "a bus leaves the town twice an hour",
            ],
            [1],
        ),
        (["a b c d e f g h", "a b c d e f g", "a   b c d e f   g"], [1, 2]),
        (["s t u v w x y", "s   t u v w x   y"], []),
        (["our shop is open on most days", "our shop is closed on most days"], []),
    ]
    rows = [(n, "\n".join(lines)) for n, (lines, _) in enumerate(cases)]
    actual = to_sorted_tuples(deduplicate_lines(documents(spark, rows)))
    assert [row[2] for row in actual] == [
        removed_indices for _, removed_indices in cases
    ]
    assert actual == list(brute_force_dedup(rows))


def test_handles_edge_case_rows(spark):
    long_near_duplicate = (
        9100,
        generate_text(9006, 40_000).replace(" ", " changed", 1),
    )
    rows = [*EDGE_CASE_ROWS, long_near_duplicate, (None, generate_text(9012))]
    near_duplicate_counts = {9100: 1, 2**63 - 1: 0}
    expected = [
        (
            (n, "", [0], near_duplicate_counts[n])
            if n in near_duplicate_counts
            else (n, text, [], 0)
        )
        for n, text in rows
    ]
    assert to_sorted_tuples(
        deduplicate_lines(documents(spark, rows))
    ) == sort_nulls_first(expected)


def test_pairs_members_of_skewed_key_across_partitions(spark, at_scale):
    rows = [(7 if n % 4 else n, n) for n in range(2000)]
    pairs_df = pair_consecutive_members(create_df(spark, "key long, member long", rows))
    assert to_sorted_tuples(pairs_df) == list(pairwise(n for n in range(2000) if n % 4))


def test_handles_empty_input(spark):
    assert deduplicate_lines(documents(spark, [])).isEmpty()
