"""End-to-end tests for the five-stage corpus pipeline: stage outputs, resuming and edge-case input."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    encode_utf8,
    with_conflicting_columns,
)
from tests.llm.test_simhash import reference_connected_components, reference_simhash
from tests.support import column


def test_each_stage_processes_previous_stage_output(
    spark, corpus_dir, corpus_rows, workspace
):
    tokenized = corpus_pipeline.run(spark, corpus_dir, workspace).collect()
    stage_dfs = [workspace.read(name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(
        df.dtypes == spark.read.parquet(f"{corpus_dir}/documents.parquet").dtypes
        for df in stage_dfs
    )
    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        column(df, "doc_id") for df in stage_dfs
    )
    texts = dict(corpus_rows)

    assert {doc_id for doc_id in texts if doc_id < 1000} <= set(filtered_ids)
    assert all(any(map(str.isalpha, texts[doc_id])) for doc_id in filtered_ids)
    assert exact_dedup_ids == sorted(
        {encode_utf8(texts[doc_id]).lower(): doc_id for doc_id in filtered_ids}.values()
    )
    components = reference_connected_components(
        [reference_simhash(texts[doc_id]) for doc_id in exact_dedup_ids], 2
    )
    assert (
        near_dedup_ids
        == sorted({exact_dedup_ids[min(component)] for component in components})
        != exact_dedup_ids
    )
    assert (
        set(mixed_ids) < set(near_dedup_ids) and max(Counter(mixed_ids).values()) == 2
    )
    assert sorted(row.doc_id for row in tokenized) == mixed_ids
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in tokenized
    )


def test_resume_skips_completed_stages(spark, corpus_dir, workspace, monkeypatch):
    def failing_stage(spark, docs, sf_dir):
        raise InterruptedError

    def make_filter_stage(limit):
        return lambda spark, docs, sf_dir: docs.filter(col("doc_id") < limit)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_filter_stage(3)), ("second", failing_stage)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, corpus_dir, workspace)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", make_filter_stage(10))],
    )
    with pytest.raises(FileExistsError, match="first"):
        corpus_pipeline.run(spark, corpus_dir, workspace)
    assert column(
        corpus_pipeline.run(spark, corpus_dir, workspace, resume=True), "doc_id"
    ) == [0, 1, 2]


@pytest.mark.parametrize("resume", [False, True])
def test_does_not_overwrite_unrelated_directory(spark, corpus_dir, workspace, resume):
    notes_path = Path(workspace.path("exact_dedup"), "notes.txt")
    notes_path.parent.mkdir()
    notes_path.write_text("mine")
    with pytest.raises(FileExistsError, match="exact_dedup"):
        corpus_pipeline.run(spark, corpus_dir, workspace, resume=resume)
    assert (
        notes_path.read_text() == "mine"
        and not Path(workspace.path("language_id")).exists()
    )


def test_pipeline_handles_empty_corpus(spark, corpus_dir, workspace):
    spark.read.parquet(f"{corpus_dir}/documents.parquet").limit(0).write.parquet(
        workspace.path("documents.parquet")
    )
    tokenized_df = corpus_pipeline.run(spark, workspace.root, workspace)
    assert tokenized_df.collect() == [] and "token_ids" in tokenized_df.columns


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, name, stage):
    nullable_col = when(col("doc_id") % 2 == 1, "odd")
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).withColumns(
        {
            "lang": nullable_col,
            "source": nullable_col,
            **dict.fromkeys(["score", "epoch", "position"], lit("mine")),
        }
    )
    result_df = stage(spark, docs, corpus_dir)
    rows = result_df.collect()
    assert result_df.dtypes == docs.dtypes or name == "bpe_encoding"
    assert len(rows) >= len(EDGE_CASE_ROWS) // 2 and {
        (row.kept, row.score, row.epoch) for row in rows
    } == {("mine",) * 3}
    assert stage(spark, docs.limit(0), corpus_dir).collect() == []
