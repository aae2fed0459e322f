"""Tests for data profiling, rule inference, key discovery and anomaly detection."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest

from assayer import ProfilerConfig
from assayer.plans.declared import declare_rule
from assayer.profiling.anomaly import (
    SCORE,
    ModelRegistry,
    discover_features,
    split_anomalies,
    train,
)
from assayer.profiling.candidates import infer_rules
from assayer.profiling.keys import find_keys
from assayer.profiling.summary import exact_profile, profile
from assayer.profiling.text_rules import rules_from_text
from tests.support import INF, NAN, column, get_failing_ids, frame, create_indexed_df

MIXED_SCHEMA = (
    "id bigint, ratio float, price decimal(30,2), `odd.name` string, day date, at timestamp_ntz, "
    "flag boolean, tags map<string,int>, raw binary"
)


@pytest.fixture
def mixed(spark):
    max_timestamp = datetime(2025, 1, 2, 3, 4, 5, 999_999)
    rows = [
        (
            2**60 + 1,
            0.1,
            Decimal("0.10"),
            "b",
            date(1, 1, 1),
            datetime(1970, 1, 1),
            True,
            {"a": 1},
            b"\xff",
        ),
        (
            2**60 + 3,
            0.7,
            Decimal("1" * 28),
            "a'\\",
            date(2025, 1, 2),
            max_timestamp,
            False,
            {},
            b"",
        ),
    ]
    return frame(spark, MIXED_SCHEMA, rows)


def collect_stats_by_column(stats_df) -> dict:
    return {row.column_name: row for row in stats_df.collect()}


@pytest.mark.parametrize("describe", [profile, exact_profile])
def test_numeric_stats_use_only_finite_values(spark, describe):
    stats = collect_stats_by_column(
        describe(
            create_indexed_df(
                spark, "double", [0.0, -0.0, 1, 3, 11, NAN, NAN, INF, None]
            )
        )
    )["value"]
    assert (
        stats.row_count,
        stats.null_count,
        stats.finite_count,
        stats.distinct_count,
    ) == (9, 1, 5, 6)
    assert (stats.min_value, stats.max_value, stats.mean, stats.p50, stats.p75) == (
        0,
        11,
        3,
        1,
        3,
    )
    assert stats.stddev == pytest.approx(np.std([0, 0, 1, 3, 11], ddof=1))


@pytest.mark.parametrize("describe", [profile, exact_profile])
def test_profile_supports_all_data_types(mixed, describe):
    stats = collect_stats_by_column(describe(mixed))
    assert {row.distinct_count for row in stats.values()} == {2}
    assert (stats["odd.name"].min_text, stats["day"].min_text) == ("a'\\", "0001-01-01")
    assert (stats["at"].max_text, stats["id"].highest) == (
        "2025-01-02 03:04:05",
        str(2**60 + 3),
    )
    assert (stats["tags"].min_text, stats["flag"].mean, stats["odd.name"].p50) == (
        None,
        None,
        None,
    )


@pytest.mark.parametrize("describe", [profile, exact_profile])
def test_profile_handles_empty_table(mixed, describe):
    rows = describe(mixed.filter("id < 0")).collect()
    assert [(row.row_count, row.distinct_count, row.mean, row.p50) for row in rows] == [
        (0, 0, None, None)
    ] * 9


def test_inferred_rules_pass_on_source_data(mixed):
    rules = infer_rules(mixed)
    assert len(rules) == 9 + 5 + 1
    assert {rule["status"] for rule in rules} == {"proposed"}
    assert get_failing_ids(mixed, *rules) == []


@pytest.mark.parametrize(
    ("values", "kinds"),
    [
        (["a"] * 99 + [""], ["present", "in_list"]),
        (["a"] * 98 + ["", None], ["in_list"]),
        (list("abcdefghij"), ["present", "in_list"]),
        (list("abcdefghijk"), ["present"]),
        ([None], []),
        ([], []),
    ],
)
def test_rule_inference_respects_thresholds(spark, values, kinds):
    rules = infer_rules(
        create_indexed_df(spark, "string", values),
        ProfilerConfig(exclude_columns=["id"]),
    )
    assert [rule["user_metadata"]["rule_kind"] for rule in rules] == kinds


def test_inferred_ranges_can_be_clipped_by_standard_deviations(spark):
    df = create_indexed_df(spark, "double", [1, 2] * 20 + [1000])
    assert get_failing_ids(df, *infer_rules(df, ProfilerConfig(sigmas=3))) == [40]


def test_find_keys_returns_only_minimal_non_null_keys(spark):
    rows = [(1, "a", 1, NAN, 1), (1, "b", None, NAN, 2), (2, "a", 3, NAN, 3)]
    df = frame(spark, "a int, b string, gappy int, constant double, serial int", rows)

    assert find_keys(df).keys == [("serial",), ("a", "b")]
    assert find_keys(df, narrowest_only=True).keys == [("serial",)]
    assert find_keys(df.union(df)).uniqueness_rules() == []


def test_find_keys_verifies_uniqueness_on_all_rows(spark, every_scale):
    df = spark.range(50_000, numPartitions=2).selectExpr(
        "least(id, 49998) AS nearly", "least(id, 30000) AS far", "id"
    )
    assert find_keys(df).keys == [("id",)]


def test_duplicate_row_at_end_of_wide_table_invalidates_all_keys(spark):
    df = spark.range(20_000, numPartitions=2).selectExpr(
        *(f"least(id, 19998) + {n} AS c{n}" for n in range(8))
    )
    assert find_keys(df).keys == []


@pytest.fixture
def sales(spark):
    rows = [
        (0, 10.0, 1, "EU"),
        (1, -1.0, 2, "us"),
        (2, 20000.0, 0, "APAC"),
        (3, None, 2, None),
    ]
    return frame(spark, "id int, net_amount double, items int, region string", rows)


@pytest.mark.parametrize(
    ("requirement", "failed"),
    [
        (
            "Net amount should be positive and items should be less than net_amount.",
            [1],
        ),
        ("Ensure net amount and items are positive", [1, 2]),
        ("Check that region is never missing", [3]),
        ("region should be one of US, EU, APAC", [1]),
        ("Region should always be in Upper Case", [1]),
        ("Items must be between 1 and 2 and items must be unique", [1, 2, 3]),
        ("For rows where net_amount > 5, region must be 'EU' or 'US'", [2]),
        ("net amount must not exceed 75", [2]),
    ],
)
def test_generates_rules_from_natural_language(sales, requirement, failed):
    generated = rules_from_text([requirement], sales)
    assert generated.not_understood == []
    assert len({rule["name"] for rule in generated.rules}) == len(generated.rules)
    assert get_failing_ids(sales, *generated.rules) == failed


def test_fuzzy_column_name_resolves_only_when_unambiguous(spark):
    schema = "id int, tip double, c_mktsegment string, discount_percentage int, net_amount int, tax_amount int"
    df = frame(
        spark, schema, [(0, -1.0, "CARS", 60, 1, 1), (1, None, "Cars", 80, 1, 1)]
    )
    expected_failures = {
        "Tip cannot be negative": [0],
        "Tip is required": [1],
        "The market segment must be upper case": [1],
        "Where discount > 70, discount must not exceed 75": [1],
    }
    for sentence, expected_ids in expected_failures.items():
        assert (
            get_failing_ids(df, *rules_from_text([sentence], df).rules) == expected_ids
        )
    unresolvable_sentences = ["Amount must be positive", "Trip must be positive"]
    assert (
        rules_from_text(unresolvable_sentences, df).not_understood
        == unresolvable_sentences
    )


def test_falls_back_to_translator_and_validates_its_rules_against_schema(sales):
    translations = {
        "Items come in pairs": "items % 2 = 0",
        "Weight must be positive": "weight > 0",
    }

    def translate(sentence, schema, statistics):
        return [declare_rule("sql_expression", {"expression": translations[sentence]})]

    assert rules_from_text(translations, sales).not_understood == list(translations)
    generated = rules_from_text(translations, sales, translator=translate)
    assert (get_failing_ids(sales, *generated.rules), generated.not_understood) == (
        [0],
        ["Weight must be positive"],
    )


def test_model_detects_injected_outliers_in_unseen_data(spark):
    rng = np.random.default_rng(1)
    model = train(
        create_indexed_df(spark, "double", [*rng.lognormal(3, 0.5, 2000), *[1e6] * 20]),
        ["value"],
    )
    unseen_df = create_indexed_df(
        spark, "double", [1e4, -1e4, 1.7e308, NAN, None, *rng.lognormal(3, 0.5, 1000)]
    )

    normal_df, anomalous_df, unscored_df = split_anomalies(model.score(unseen_df))

    assert column(anomalous_df, "id")[:3] == [0, 1, 2]
    assert anomalous_df.count() < 3 + 10
    assert column(unscored_df, "id") == [3, 4]
    assert None not in column(normal_df, SCORE)


def test_dominant_value_does_not_cause_false_positives(spark):
    df = create_indexed_df(
        spark, "double", [*np.random.default_rng(1).normal(0, 1, 1200), *[0.0] * 800]
    )
    assert split_anomalies(train(df, ["value"]).score(df))[1].count() < 10


def test_each_segment_is_scored_by_its_own_model(spark, every_scale):
    rows = [
        (kind, float(base + step))
        for kind, base in [("low", 0), (None, 1000)]
        for step in range(9)
    ]
    df = frame(
        spark,
        "kind string, value double",
        [*rows, ("rare", 1.0), *[("constant", 5.0)] * 9],
    )
    test_rows = [
        ("low", 4.0),
        ("low", 1004.0),
        (None, 1004.0),
        ("rare", 1.0),
        ("constant", 5.0),
        ("constant", 5.1),
    ]

    scored_df = train(df, ["value"], segment_by=["kind"], min_rows=5).score(
        frame(spark, df.schema.toDDL(), test_rows)
    )

    scores = {(kind, value): score for kind, value, score in scored_df.collect()}
    assert [scores[row] for row in test_rows] == pytest.approx(
        [0, 1, 0, None, 0, 1], abs=0.02
    )


def test_contributions_identify_anomalous_feature(spark):
    df = frame(
        spark,
        "a double, b double, empty double",
        [(float(n), float(n), None) for n in range(21)],
    )
    model = train(df, allow_gaps=True)
    anomalous_row, normal_row = model.score(
        frame(spark, df.schema.toDDL(), [(NAN, 500.0, 1.0), (10.0, 10.0, None)]),
        explain=True,
        allow_gaps=True,
    ).collect()
    assert (anomalous_row.severity, anomalous_row.contributions) == (
        "high",
        {"a": 0, "b": 1, "empty": 0},
    )
    assert (normal_row.severity, set(normal_row.contributions.values())) == ("low", {0})


def test_feature_discovery_excludes_identifier_columns(spark):
    df = spark.range(500).selectExpr(
        "id AS serial", "id % 5 AS shop_id", "id % 7 AS items", "id / 3 AS price", "'x'"
    )
    assert discover_features(df) == ["items", "price"]


def test_model_registry_retains_all_versions(spark, workspace):
    registry = ModelRegistry(spark, workspace.table("models"))
    test_df = create_indexed_df(spark, "int", [2])
    for values in ([1, 2, 3], [101, 102, 103], []):
        registry.register(
            "amounts", train(create_indexed_df(spark, "int", values), ["value"])
        )

    scores = [
        registry.load("amounts", version).score(test_df).first()[SCORE]
        for version in (1, 2, None)
    ]
    assert scores == pytest.approx([0, 0.95, None], abs=0.01)
    with pytest.raises(LookupError, match="no model 'other'"):
        registry.load("other")
