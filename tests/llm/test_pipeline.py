"""Test the corpus pipeline end to end, with each stage consuming the previous stage's output."""

from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    read_sample_rows,
    create_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import sample_dir
from wagelens.llm.queries import read_table
from wagelens.llm.token_shards import TokenShards
from wagelens.workspace import checkpoint_to_parquet


def test_applies_every_stage_with_edge_case_rows(spark):
    data_dir = sample_dir("sf0.01")
    edge_cases_df = create_df(spark, "doc_id long, text string", EDGE_CASE_ROWS)
    docs_df = read_table(spark, data_dir, "documents").unionByName(
        edge_cases_df, allowMissingColumns=True
    )
    docs_df = with_conflicting_columns(docs_df)
    input_dtypes, outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = checkpoint_to_parquet(stage(spark, docs_df, data_dir))
        outputs[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }
    assert (
        id_counts["quality"] > id_counts["near_copies"] > id_counts["decontamination"]
    )

    labels = read_sample_rows("sf0.01", "labels", "doc_id", "quality")
    assert (
        sum((doc_id in id_counts["quality"]) != quality for doc_id, quality in labels)
        < 5
    )
    assert max(Counter(row.text for row in outputs["near_copies"]).values()) == 1
    items = [text for (text,) in read_sample_rows("sf0.01", "benchmark", "text")]
    clean_rows = [
        row
        for row in outputs["near_copies"]
        if not any(i in (row.text or "") for i in items)
    ]
    assert Counter(outputs["decontamination"]) == Counter(clean_rows)

    clean_word_count, mixed_word_count = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (clean_rows, outputs["mixing"])
    )
    assert 1.4 < mixed_word_count / clean_word_count < 1.6
    assert (
        id_counts["mixing"].keys() < id_counts["decontamination"].keys()
        and max(id_counts["mixing"].values()) == 2
    )
    assert id_counts["tokens"] == id_counts["mixing"]


def test_empty_input_produces_empty_shards(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = read_table(spark, sample_dir("sf0.001"), name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).isEmpty()
    assert TokenShards(spark, str(tmp_path / "out" / "tokens")).documents().isEmpty()
