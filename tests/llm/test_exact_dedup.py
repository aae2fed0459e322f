"""Tests for exact deduplication, using SQL and plain Python as references."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from assayer.jobs.index import get_reference_sql
from assayer.llm import exact_dedup
from assayer.llm.exact_dedup import (
    DigestCollisionError,
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from assayer.llm.jobs import exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    encode_utf8,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    frame,
    plan_of,
)


def test_job_matches_reference_sql(spark, corpus_dir):
    with connect_duckdb(corpus_dir) as connection:
        assert_matches_sql(
            exact_duplicates(spark, corpus_dir),
            connection,
            get_reference_sql(exact_duplicates),
        )


def test_binary_merge_tree_handles_edge_cases_and_hot_key(spark):
    rows = [*EDGE_CASE_ROWS, *((n, "flood") for n in range(200, 500))]
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[hashlib.sha256(encode_utf8(text)).hexdigest()].append(doc_id)
    expected = []
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        expected += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]

    docs = with_conflicting_columns(documents(spark, rows, partitions=11))
    assert_same_rows(find_exact_duplicates(docs, fan_in=2).collect(), expected)


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    rows = [
        (1, "a"),
        (2, "A"),
        (2, "A"),
        (2, "b"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_exact_duplicates(docs, keep="largest", fold_case=True)
    assert deduped_df.dtypes == docs.dtypes
    expected = [
        (2, "A", "mine"),
        (2, "b", "mine"),
        (None, "c", "mine"),
        (4, "", "mine"),
    ]
    assert_same_rows(deduped_df.select("doc_id", "text", "kept").collect(), expected)


def test_texts_differing_only_in_invalid_utf8_are_not_duplicates(spark):
    # Synthetic test data: Latin-1 text that isn't valid UTF-8.
    texts = [
        b"CAF\xe9 \xff",
        b"caf\xe9 \xff",
        b"caf\xc9 \xff",
        b"A\xff",
        b"A\xfe",
        "a\ufffd".encode(),
    ]
    docs = frame(spark, "doc_id bigint, text binary", enumerate(texts)).withColumn(
        "text", col("text").cast("string")
    )
    lowered = [text.lower() for text in texts]
    expected = [
        (doc_id, lowered.index(text), hashlib.sha256(text).hexdigest())
        for doc_id, text in enumerate(lowered)
    ]
    result_df = find_exact_duplicates(docs, fold_case=True)
    assert_same_rows(
        result_df.select("doc_id", "keep_id", "text_sha256").collect(), expected
    )


def test_merge_runs_sort_merges_once_per_level_without_python_udfs(spark):
    runs_df = spark.range(100).selectExpr(
        "id % 7 AS digest",
        "0 AS length",
        "0 AS witness",
        "id % 9 AS run",
        "struct(id) AS keeper",
        "1 AS group_size",
    )
    plan = plan_of(merge_runs(runs_df, runs=9, fan_in=2, best=F.min))
    assert (plan.count("Exchange"), plan.count("SortAggregate")) == (4, 8)
    assert "Python" not in plan


def test_raises_on_digest_collision(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup,
        "_identity",
        lambda text: [length(text).alias(n) for n in exact_dedup._DEDUP_KEY],
    )
    with pytest.raises(DigestCollisionError):
        find_exact_duplicates(documents(spark, [(1, "one"), (2, "two")]))


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
