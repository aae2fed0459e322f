"""Tests for temperature-based source mixing: weights meet the target and samples match the weights."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from assayer.llm.jobs import MIXTURE, source_mixture
from assayer.llm.mixing import MixTarget, mix_sources, compute_source_budgets
from tests.conftest import SCALES
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    encode_utf8,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, records, settings

SOURCE_SIZES = {"web": 90_000, "books": 8000, "news": 1000, None: 1000}


def compute_source_weights(spark, target: MixTarget) -> dict:
    budgets = compute_source_budgets(
        frame(spark, "source string, tokens bigint", SOURCE_SIZES.items()), target
    ).collect()
    raw_weights = {row.source: row.tokens**row.exponent for row in budgets}
    assert [row.weight for row in budgets] == pytest.approx(
        [weight / sum(raw_weights.values()) for weight in raw_weights.values()]
    )
    return {row.source: row.weight for row in budgets}


def test_exponent_meets_target_entropy(spark):
    weights = compute_source_weights(
        spark, MixTarget(entropy=0.8, max_epochs=100)
    ).values()
    assert -sum(weight * math.log(weight, 4) for weight in weights) == pytest.approx(
        0.8
    )
    assert compute_source_weights(spark, MixTarget(entropy=0.1))[
        "web"
    ] == pytest.approx(0.9)
    assert compute_source_weights(spark, MixTarget(max_epochs=100))[
        "web"
    ] == pytest.approx(0.25)


def test_max_epochs_caps_weights_and_raises_when_infeasible(spark):
    assert compute_source_weights(spark, MixTarget(max_epochs=3, tokens=50_000))[
        "news"
    ] * 50_000 == pytest.approx(3000)
    with pytest.raises(ValueError, match="more than 2 epochs"):
        compute_source_weights(spark, MixTarget(max_epochs=2, tokens=300_000))


def test_sampling_meets_budgets_evenly_and_is_independent_of_partitioning(spark):
    rows = [
        (n, "same", ["news", None, *["web"] * 18][n % 20], 5 + n % 11)
        for n in range(4000)
    ]
    docs = frame(spark, "doc_id bigint, text string, source string, size int", rows)

    def collect_mixture(num_partitions: int) -> list:
        target = MixTarget(max_epochs=2.5)
        return mix_sources(
            docs.repartition(num_partitions),
            target,
            tokens=col("size"),
            block_tokens=200,
        ).collect()

    mixture = collect_mixture(2)
    by_source = defaultdict(list)
    for row in sorted(mixture, key=lambda row: row.position):
        by_source[row.source].append(row)
    for source, expected_repeats in {"web": {1}, "news": {2, 3}, None: {2, 3}}.items():
        samples = by_source[source]
        budget = samples[0].source_weight * sum(size for *_, size in rows)
        assert sum(row.size for row in samples) == pytest.approx(budget, abs=8)
        assert sum(row.size for row in samples if row.position < 0.3) == pytest.approx(
            0.3 * budget, abs=8
        )
        assert set(Counter(row.doc_id for row in samples).values()) == expected_repeats
    first_epoch, second_epoch = (
        [row.doc_id for row in by_source["news"] if row.epoch == epoch]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    with settings(spark, SCALES["shuffled"]):
        assert_same_rows(collect_mixture(7), mixture)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_single_source_rows_are_sampled_exactly_once(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "source", lit(None).cast("string")
    )
    mixed_df = mix_sources(docs.withColumn("epoch", lit("replaced")))
    assert_same_rows(
        mixed_df.select("doc_id", "text", "epoch", "block").collect(),
        [(*row, 0, "mine") for row in rows],
    )


def test_job_samples_each_source_according_to_its_weight(spark, corpus_dir):
    token_counts = defaultdict(list)
    for row in records(corpus_dir, "documents"):
        token_counts[row["source"]].append(len(encode_utf8(row["text"]).split()) + 1)
    total_tokens = sum(map(sum, token_counts.values()))
    sampled = (
        source_mixture(spark, corpus_dir)
        .groupBy("source", "source_weight")
        .agg(F.sum("n_tokens"))
        .collect()
    )
    assert {source for source, *_ in sampled} == set(token_counts)
    for source, weight, tokens in sampled:
        assert tokens == pytest.approx(
            weight * total_tokens, abs=max(token_counts[source]) / 2 + 1
        )
        assert (
            weight * total_tokens <= MIXTURE.max_epochs * sum(token_counts[source]) + 1
        )
