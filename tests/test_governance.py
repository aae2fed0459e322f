"""Tests for the rule lifecycle, promotion between environments, platform setup and schema drift."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from assayer import (
    ConfigError,
    InputConfig,
    Run,
    RunConfig,
    apply_checks,
    checks,
    load_checks,
    rule,
    save_checks,
)
from assayer.governance.compatibility import find_rules_on_missing_columns
from assayer.governance.enforcement import enforce_in_transit
from assayer.governance.history import (
    HISTORY_SCHEMA,
    RuleHistory,
    get_active_rules,
    get_rule_states,
    get_validity_periods,
    with_validation_problem,
)
from assayer.governance.platform import ENV_SETTING, Platform
from assayer.governance.promotion import (
    merge_rule_set,
    promote_if_no_new_rejections,
    promote_safe_changes,
)
from assayer.governance.regression import RuleTest
from assayer.governance.schema_drift import (
    SNAPSHOT_SCHEMA,
    capture_schema_snapshot,
    schema_changes,
    tables_to_reprofile,
)
from assayer.jobs.common import build_test_platform
from assayer.plans import usability
from assayer.plans.declared import declare_rule
from assayer.sources.rule_store import RuleTable, rules_to_df
from tests.support import assert_same_rows, column, frame, create_indexed_df


def april_datetime(day: int) -> datetime:
    return datetime(2025, 4, day)


def cap(limit, name="cap", **options):
    return declare_rule(
        "is_not_greater_than", {"column": "value", "limit": limit}, name=name, **options
    )


def make_approval_history(spark, rules):
    """Build a history of approved upper-limit rules from (environment, rule set, name, version, criticality, limit)."""
    rows = []
    for change_id, (*version_key, criticality, limit) in enumerate(rules):
        definition = (
            criticality,
            "is_not_greater_than",
            json.dumps({"column": "value", "limit": limit}),
            None,
        )
        rows.append(
            (change_id, *version_key, "approved", *definition, april_datetime(1))
        )
    return frame(spark, HISTORY_SCHEMA, rows)


def test_rule_lifecycle_is_recorded_in_append_only_history(spark, workspace):
    history = RuleHistory(spark, workspace.path("history"))
    rule_key = ("dev", "bills", "cap")
    assert history.propose("dev", "bills", cap(1), april_datetime(1)) == 1
    history.approve(*rule_key, april_datetime(2))
    initial_rows = history.frame().collect()
    assert history.propose("dev", "bills", cap(2), april_datetime(3)) == 2
    history.reject(*rule_key, april_datetime(4))
    with pytest.raises(ValueError, match="not proposed"):
        history.approve(*rule_key)
    history.deprecate(*rule_key, april_datetime(5))

    history_df = history.frame()
    state_cols = ["state", "rule_version", "pending_version"]
    states = [
        get_rule_states(history_df, april_datetime(day)).select(*state_cols).first()
        for day in (1, 3, 5)
    ]
    assert states == [
        ("unapproved", None, 1),
        ("active", 1, 2),
        ("deprecated", 1, None),
    ]
    assert set(initial_rows) < set(history_df.collect())
    assert column(
        get_active_rules(history_df, "dev", as_of=april_datetime(4)), "arguments"
    ) == ['{"column": "value", "limit": 1}']
    assert get_active_rules(history_df, "dev").isEmpty()
    periods_df = get_validity_periods(history_df).select(
        "valid_from", "valid_to", "ended_by"
    )
    assert periods_df.collect() == [
        (april_datetime(2), april_datetime(5), "deprecated")
    ]


def test_validation_reports_first_problem_per_definition(spark):
    # These definitions are intentionally invalid.
    cases = [
        ("Error", "nonsense", None, "bad_criticality"),
        (None, "IS_NOT_NULL", None, "unknown_function"),
        ("warn", "is_not_null", "{'column': 'a'}", "bad_arguments"),
        ("warn", "is_not_null", '{"column": "a"} x', "bad_arguments"),
        ("warn", "is_not_null", '[{"column": "a"}]', "bad_arguments"),
        ("warn", "is_not_null", '{"Column": "a", "column": null}', "missing_argument"),
        ("warn", "is_in_list", '{"column": 1, "allowed": {}, "extra": 1}', None),
    ]
    definitions_df = frame(
        spark,
        "criticality string, check_function string, arguments string",
        [c[:3] for c in cases],
    )
    assert_same_rows(with_validation_problem(definitions_df).collect(), cases)


def test_promotion_blocks_unsafe_changes_and_is_idempotent(spark, workspace):
    history_df = make_approval_history(
        spark,
        [
            ("dev", "t", "new_warning", 1, "warn", 5),
            ("dev", "t", "new_error", 1, None, 5),
            ("dev", "t", "malformed", 1, "warn", None),
            ("dev", "t", "tightened", 2, "error", 5),
            ("test", "t", "tightened", 1, "error", 9),
            ("dev", "t", "equal", 2, None, 5),
            ("test", "t", "equal", 1, "error", 5),
            ("test", "t", "retired", 1, "error", 5),
        ],
    )
    target = RuleTable(spark, workspace.table("test_rules"))
    target.save(get_active_rules(history_df, "test"))

    for _ in range(2):
        plan_df = promote_safe_changes(history_df, "dev", target)
        assert column(plan_df.filter("blocked"), "rule_name") == [
            "malformed",
            "new_error",
            "tightened",
        ]
        stored_versions = dict(
            target.frame().select("rule_name", "rule_version").collect()
        )
        assert stored_versions == {"new_warning": 1, "tightened": 1, "equal": 1}
    with pytest.raises(ConfigError, match="environment"):
        promote_safe_changes(history_df, "staging", target)


def test_promotion_gate_blocks_stricter_rules_only_if_they_reject_new_rows(
    spark, workspace
):
    limits = [("prod", 1, 100), ("test", 2, 10)]
    rules = [
        (env, name, "cap", version, None, limit)
        for env, version, limit in limits
        for name in ("low", "high")
    ]
    history_df = make_approval_history(spark, rules)
    target = RuleTable(spark, workspace.table("prod_rules"))
    target.save(get_active_rules(history_df, "prod"))
    tables = {
        "low": create_indexed_df(spark, "int", [1, 500]),
        "high": create_indexed_df(spark, "int", [50, 500]),
    }

    impact_df = promote_if_no_new_rejections(history_df, "test", "prod", tables, target)

    assert dict(impact_df.select("rule_set", "decision").collect()) == {
        "low": "promote",
        "high": "block",
    }
    assert dict(target.frame().select("rule_set", "rule_version").collect()) == {
        "low": 2,
        "high": 1,
    }


def test_merge_rule_set_upserts_and_is_idempotent(spark, workspace):
    table = RuleTable(spark, workspace.table("rules"))
    save_checks(spark, [cap(1), cap(1, "old")], table.name, "bills")
    save_checks(spark, [cap(1)], table.name, "trips")

    merged_rows = (
        merge_rule_set(table, "bills", [cap(2), cap(2, "new")])
        .select("rule_set", "rule_name", "action")
        .collect()
    )
    merge_rule_set(table, "bills", [cap(2), cap(2, "new")])

    expected_actions = [
        ("bills", "cap", "replaced"),
        ("bills", "new", "inserted"),
        ("bills", "old", "kept"),
    ]
    assert_same_rows(merged_rows, [*expected_actions, ("trips", "cap", "kept")])
    assert sorted(load_checks(spark, table.name, "bills"), key=str) == [
        cap(2),
        cap(2, "new"),
        cap(1, "old"),
    ]


def test_fault_injection_detects_weakened_rule_and_is_blocked_in_prod(spark):
    rule_test = RuleTest(
        {"current": [cap(10)], "weaker": [cap(16)]},
        "current",
        {"high": {"value": "value + 10"}},
    )
    df = create_indexed_df(spark, "int", [1, 9, 99])
    expected = [("current", "high", 2, 2, True), ("weaker", "high", 2, 1, False)]
    assert_same_rows(
        rule_test.run(df, "test").filter("fault = 'high'").collect(), expected
    )
    with pytest.raises(ConfigError, match="prod"):
        rule_test.run(df, "prod")


def test_platform_validates_required_settings():
    components = ("RULES", "METRICS", "QUARANTINE")
    table_settings = {
        f"ASSAYER_{component}_{suffix}": "x"
        for component in components
        for suffix in ("SCHEMA", "TABLE")
    }
    assert (
        Platform.from_settings(
            {**table_settings, ENV_SETTING: "dev", "ASSAYER_CATALOG": "lake"}
        ).rules_table
        == "lake.x.x"
    )
    with pytest.raises(ConfigError, match="ASSAYER_RULES_TABLE"):
        Platform.from_settings(
            {**table_settings, ENV_SETTING: "dev", "ASSAYER_RULES_TABLE": ""}
        )
    with pytest.raises(ConfigError, match="dev, test, prod"):
        Platform.from_settings({**table_settings, ENV_SETTING: "staging"})


def test_shared_quarantine_accepts_any_schema_and_is_preserved_by_repeated_bootstrap(
    spark, workspace
):
    platform = build_test_platform(workspace)
    run = Run()
    platform.bootstrap(spark)
    inputs = {
        "numbers": create_indexed_df(spark, "int", [1, None]),
        "texts": frame(spark, "value string", [(None,)]),
    }
    rules = [rule(checks.is_not_null, "value")]
    platform.quarantine(
        {name: apply_checks(df, rules, run=run) for name, df in inputs.items()}, run
    )
    platform.bootstrap(spark)

    quarantined_rows = (
        spark.table(platform.quarantine_table)
        .select("input_location", "record")
        .collect()
    )
    assert_same_rows(
        quarantined_rows,
        [("numbers", '{"id":1,"value":null}'), ("texts", '{"value":null}')],
    )


def test_schema_changes_are_classified(spark):
    cases = {
        "same": (("int", True), ("int", True), None),
        "added": (None, ("int", True), False),
        "dropped": (("int", True), None, True),
        "widened": (("float", True), ("double", True), False),
        "narrowed": (("bigint", True), ("tinyint", True), True),
        "retyped": (("int", True), ("double", True), True),
        "now_nullable": (("int", False), ("int", True), True),
        "now_required": (("int", True), ("int", False), False),
    }
    rows = [
        ("t", april_datetime(1 + 7 * n), path, *case[n], 1)
        for path, case in cases.items()
        for n in (0, 1)
        if case[n]
    ]
    snapshots_df = frame(
        spark,
        SNAPSHOT_SCHEMA,
        [*rows, ("first_seen", april_datetime(8), "a", "int", True, 1)],
    )

    changes_df = schema_changes(snapshots_df)

    expected = [(path, path, case[2]) for path, case in cases.items() if path != "same"]
    assert_same_rows(
        changes_df.select("field_path", "change_kind", "is_breaking").collect(),
        expected,
    )
    assert column(tables_to_reprofile(snapshots_df, changes_df), "table_name") == ["t"]


def test_finds_rules_referencing_missing_columns(spark):
    before_df, after_df = (
        frame(spark, f"ID int, box struct<size:int>{extra}", [])
        for extra in (", gone int", "")
    )
    snapshots_df = capture_schema_snapshot(
        spark, {"t": before_df}, april_datetime(1)
    ).union(capture_schema_snapshot(spark, {"t": after_df}, april_datetime(8)))
    rules = [
        declare_rule("is_not_null", {"column": name}, name=name)
        for name in ("id", "box", "box.size", "abs(gone)")
    ]
    rules.append(
        declare_rule("is_unique", {"columns": ["id", "gone", "never"]}, name="key")
    )

    affected_rules_df = find_rules_on_missing_columns(
        rules_to_df(spark, rules, "t").union(rules_to_df(spark, rules, "u")),
        snapshots_df,
    )

    expected = [
        ("t", "key", "error", "gone", april_datetime(1)),
        ("t", "key", "error", "never", None),
    ]
    assert_same_rows(affected_rules_df.collect(), expected)


@pytest.mark.parametrize(
    ("expression", "skipped"), [("value > 0", []), ("1 / value > 0", ["doubtful"])]
)
def test_enforce_in_transit_runs_trials_only_after_a_rule_raises(
    spark, workspace, monkeypatch, expression, skipped
):
    trial_calls = []
    split_by_trial = usability.split_by_trial
    monkeypatch.setattr(
        usability,
        "split_by_trial",
        lambda *args: trial_calls.append(args) or split_by_trial(*args),
    )
    definitions = {
        "low": (
            "error",
            "is_not_less_than",
            json.dumps({"column": "value", "limit": 0}),
        ),
        "doubtful": ("warn", "sql_expression", json.dumps({"expression": expression})),
    }
    history_rows = [
        (
            change_id,
            "prod",
            "amounts",
            name,
            1,
            "approved",
            *definition,
            None,
            datetime(2025, 4, 1),
        )
        for change_id, (name, definition) in enumerate(definitions.items())
    ]
    workspace.store("input", create_indexed_df(spark, "int", [5, -5, 7, 0]))
    sinks = (
        workspace.output(name, "append", as_table=True)
        for name in ("silver", "quarantine", "metrics")
    )
    config = RunConfig("amounts", InputConfig(workspace.path("input")), *sinks)

    result, report_df = enforce_in_transit(
        spark, frame(spark, HISTORY_SCHEMA, history_rows), "prod", config
    )
    assert (column(report_df, "rule_name"), len(trial_calls)) == (skipped, len(skipped))
    assert (column(result.output, "id"), column(result.quarantine, "id")) == (
        [0, 2, 3],
        [1] if skipped else [1, 3],
    )
