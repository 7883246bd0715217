"""Test that decontamination flags only verbatim and reparameterised benchmark items."""

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
    generate_text,
    read_sample_rows,
    create_df,
    with_conflicting_columns,
)
from tests.support import sample_dir, to_sorted_tuples
from wagelens.llm.decontamination import BenchmarkLeaks
from wagelens.llm.queries import benchmark_leaks

# Synthetic benchmark questions.
ITEM_TEMPLATE = (
    "{} walks {} {} to the market every morning, while {} walks only {} {} to get there. "
    "How much further does {} have to walk than {} on the way to the market?"
)
ITEM = ITEM_TEMPLATE.format("Tom", 5, "miles", "Ann", 3, "miles", "Tom", "Ann")
SHORT_ITEM = "which river runs through the old capital of the north?"
BENCHMARK = [
    (1, ITEM),
    (1, ITEM),
    (2, SHORT_ITEM),
    (3, "too short"),
    (4, None),
    (5, ""),
]

SUBSTITUTED_ITEM = ITEM_TEMPLATE.format(
    "Mary Jane", "1,250.5", "km", "Émile", "two", "km", "Mary Jane", "Émile"
)
CONTAMINATED_DOCS = {
    1: (f"{generate_text(1)} Heaton {ITEM} {generate_text(2)}", [1], False),
    2: (ITEM.upper().replace(" ", "\u00a0\n"), [1], False),
    3: (f"{generate_text(3, 30_000)}. {SUBSTITUTED_ITEM}", [1], True),
    4: (f"“{SHORT_ITEM}” {ITEM[:90]}", [1, 2], False),
    9: (f"{ITEM[:50]} {generate_text(4)} too short", [3], False),
}
CLEAN_DOCS = {
    5: ITEM_TEMPLATE.format("Bob", 7, "km", "Eve", 2, "km", "Zed", "Eve"),
    6: ITEM_TEMPLATE.format("Bob", 7, "km", "Bob", 2, "km", "Bob", "Bob"),
    7: ITEM_TEMPLATE.format("Bob", 7, "km", "Eve", 2, "hours", "Bob", "Eve"),
    8: f"{ITEM[:50]} {generate_text(4)} too",
}


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(create_df(spark, "item_id long, text string", rows))


def test_sample_data_matches_substring_search(spark):
    items = read_sample_rows("sf0.01", "benchmark", "item_id", "text")
    expected = [
        (doc_id, [item_id for item_id, item in items if item in text])
        for doc_id, text in read_sample_rows("sf0.01", "documents", "doc_id", "text")
    ]
    assert any(item_ids for _, item_ids in expected)
    assert (
        to_sorted_tuples(
            benchmark_leaks(spark, sample_dir("sf0.01")), "doc_id", "item_ids"
        )
        == expected
    )


def test_flags_reparameterised_items_only_if_substitutions_are_consistent(
    spark, at_scale
):
    clean_rows = [*CLEAN_DOCS.items(), *EDGE_CASE_ROWS, (1, generate_text(5))]
    contaminated_rows = [
        (n, text, ids, reparameterised)
        for n, (text, ids, reparameterised) in CONTAMINATED_DOCS.items()
    ]
    contaminated_rows += [(n, ITEM, [1], False) for n in (None, 100, *range(100, 300))]
    docs_df = documents(spark, clean_rows + [row[:2] for row in contaminated_rows])
    leaks = BenchmarkLeaks(docs_df, create_benchmark_df(spark, BENCHMARK))

    expected = [(n, False, [], False) for n, _ in clean_rows]
    expected += [
        (n, True, ids, reparameterised)
        for n, _, ids, reparameterised in contaminated_rows
    ]
    columns = ["doc_id", "contaminated", "item_ids", "reparameterised"]
    assert to_sorted_tuples(leaks.report(), *columns) == sort_nulls_first(expected)
    assert to_sorted_tuples(
        leaks.clean_documents(), "doc_id", "text"
    ) == sort_nulls_first(clean_rows)
    assert leaks.clean_documents().columns == docs_df.columns


def test_flags_reparameterised_numeric_items_but_not_unrelated_number_lists(
    spark, at_scale
):
    def format_number_list(start):
        return ", ".join(map(str, range(start, start + 20)))

    # Synthetic questions and documents.
    race_template = "{} runs {} {unit} in {} minutes. {} runs {} {unit} in {} minutes. Who is faster?"
    median_template = "Find the median of {} and explain it."
    items = [
        (1, race_template.format("Tom", 5, 20, "Ann", 3, 15, unit="km")),
        (2, median_template.format(format_number_list(1))),
        (3, "Add 3 kg, 40 g, 7 mg, 2 lb, 9 oz and 5 tons."),
        (4, format_number_list(500)),
    ]
    cases = [
        (race_template.format("Bob", 8, 50, "Eve", 6, 45, unit="miles"), [1], 1.0),
        (
            f"{generate_text(1)} {median_template.format(format_number_list(40))} {generate_text(2)}",
            [2],
            1.0,
        ),
        ("Add 8 km, 11 m, 6 cm, 4 ft, 12 mm and 1 miles.", [3], 1.0),
        (f"{generate_text(3)} {format_number_list(500)}", [4], 1.0),
        (race_template.format("Bob", 8, 50, "Bob", 6, 45, unit="miles"), [], 0.0),
        (format_number_list(70), [], 0.0),
        (f"a table of {format_number_list(70)} and more", [], 0.0),
    ]
    docs_df = documents(spark, [(n, case[0]) for n, case in enumerate(cases)])
    report_df = BenchmarkLeaks(docs_df, create_benchmark_df(spark, items)).report()
    expected = [(n, *case[1:]) for n, case in enumerate(cases)]
    assert to_sorted_tuples(report_df, "doc_id", "item_ids", "coverage") == expected


def test_items_shorter_than_window_require_full_match(spark, at_scale):
    # Synthetic questions and documents.
    items = [
        (1, "What is the capital of Australia?"),
        (2, "Mary Ann Lee paid 1,250.50 dollars for it"),
        (3, "Who is Tom?"),
    ]
    cases = [
        (
            f"{generate_text(1)} what is the capital of australia {generate_text(2)}",
            [1],
            False,
        ),
        ("What is the capital of Peru?", [1], True),
        (f"{generate_text(3)} Bob paid 7 dollars for it", [2], True),
        ("Who is Tom?", [3], False),
        ("This is Paris.", [], False),
        ("What is the capital", [], False),
        ("of Australia?", [], False),
    ]
    docs_df = documents(spark, [(n, case[0]) for n, case in enumerate(cases)])
    report_df = BenchmarkLeaks(docs_df, create_benchmark_df(spark, items)).report()
    expected = [
        (n, ids, reparameterised, float(bool(ids)))
        for n, (_, ids, reparameterised) in enumerate(cases)
    ]
    assert (
        to_sorted_tuples(report_df, "doc_id", "item_ids", "reparameterised", "coverage")
        == expected
    )


def test_flags_item_with_null_id(spark):
    leaks = BenchmarkLeaks(
        documents(spark, [(1, ITEM)]), create_benchmark_df(spark, [(None, ITEM)])
    )
    assert to_sorted_tuples(leaks.report()) == [(1, True, [], 1.0, False)]


@pytest.mark.parametrize(("rows", "items"), [([], BENCHMARK), ([(1, ITEM)], [])])
def test_handles_empty_input(spark, rows, items):
    leaks = BenchmarkLeaks(documents(spark, rows), create_benchmark_df(spark, items))
    assert to_sorted_tuples(leaks.clean_documents(), "doc_id", "text") == rows
