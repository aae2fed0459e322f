"""Declaring rules, applying them together, and reading the result."""

from __future__ import annotations

import pytest
import yaml
from pyspark.errors import AnalysisException
from pyspark.sql.functions import array_size, col, concat, lit

from assayer import (
    WARN,
    InvalidRuleError,
    ResultColumns,
    Run,
    apply_checks,
    apply_checks_and_split,
    checks,
    explode_issues,
    for_each_column,
    make_condition,
    rule,
    validate_checks,
)
from assayer.plans.declared import declare_rule
from assayer.plans.usability import split_by_trial
from tests.support import (
    assert_same_rows,
    column,
    get_errors_by_key,
    get_failing_ids,
    frame,
    create_indexed_df,
)

RULES = [
    *for_each_column(
        ["name", "age"], checks.is_not_null_and_not_empty, name="{column}_missing"
    ),
    rule(checks.is_unique, ["name"]),
    rule(
        checks.is_in_range,
        "age",
        18,
        120,
        criticality=WARN,
        filter="id > 1",
        user_metadata={"owner": "sales"},
    ),
]
DECLARED_RULES = yaml.safe_load("""
- name: "{column}_missing"
  check: {function: is_not_null_and_not_empty, for_each_column: [name, age]}
- check: {function: is_unique, for_each_column: [[name]], dimension: a key for other tools}
- criticality: warn
  filter: id > 1
  user_metadata: {owner: sales}
  check: {function: is_in_range, arguments: {column: age, min_limit: 18, max_limit: 120}}
""")


@pytest.fixture
def people(spark):
    rows = [(1, "a", 5), (2, "b", 5), (3, "", None), (4, "c", 30), (5, "c", 130)]
    return frame(spark, "id int, name string, age int", rows)


def test_issues_follow_rule_order_and_are_null_where_there_are_none(people):
    assert_same_rows(
        apply_checks(people, RULES)
        .select("id", "_errors.name", "_warnings.name")
        .collect(),
        [
            (1, None, None),
            (2, None, ["age_not_in_range"]),
            (3, ["name_missing", "age_missing"], None),
            (4, ["name_is_not_unique"], None),
            (5, ["name_is_not_unique"], ["age_not_in_range"]),
        ],
    )


def test_declared_rules_give_the_same_issues_as_objects(people):
    run = Run()
    declared, objects = (
        apply_checks(people, rules, run=run).collect()
        for rules in (DECLARED_RULES, RULES)
    )
    assert_same_rows(declared, objects)


def test_a_row_with_only_warnings_is_on_both_sides_unless_the_split_is_strict(people):
    valid, invalid = apply_checks_and_split(people, RULES)
    assert (column(valid, "id"), column(invalid, "id")) == ([1, 2], [2, 3, 4, 5])
    assert (valid.columns, invalid.columns) == (
        people.columns,
        [*people.columns, "_errors", "_warnings"],
    )
    assert column(apply_checks_and_split(people, RULES, strict=True)[0], "id") == [1]


def test_an_issue_says_which_rule_and_run_raised_it(people):
    run = Run(
        "nightly",
        ResultColumns("faults", "doubts"),
        {"owner": "platform", "source": "shop"},
    )
    (row,) = explode_issues(
        apply_checks(people.filter("id = 2"), RULES, run=run), run.columns
    ).collect()

    assert (row.criticality, row.result_column) == ("warn", "doubts")
    assert row.issue.asDict() == {
        "name": "age_not_in_range",
        "message": "age is outside 18 to 120",
        "columns": ["age"],
        "filter": "id > 1",
        "function": "is_in_range",
        "run_id": run.id,
        "run_time": run.started_at.astimezone().replace(tzinfo=None),
        "user_metadata": {"owner": "sales", "source": "shop"},
    }


def test_checking_again_replaces_the_earlier_issues(people):
    assert get_errors_by_key(
        apply_checks(people, RULES), "id", [rule(checks.is_not_null, "age")]
    ) == {3: "age_is_null"}


def test_without_rules_every_row_is_valid(people):
    valid, invalid = apply_checks_and_split(people, [])
    assert (valid.count(), invalid.count()) == (5, 0)


def test_repeated_names_are_numbered(people):
    rules = [rule(checks.is_not_greater_than, "age", limit) for limit in (100, 120)]
    assert get_errors_by_key(people, "id", rules) == {
        5: "age_greater_than_limit,age_greater_than_limit_2"
    }


def test_a_filter_guards_a_condition_that_would_raise_outside_it(spark):
    df = create_indexed_df(spark, "int", [0, 1, 10, None])
    assert get_failing_ids(
        df, rule(checks.sql_expression, "10 / value > 5", filter="value <> 0")
    ) == [2]


def test_hundreds_of_rules_run_as_one_set(spark):
    rules = [
        rule(checks.is_not_greater_than, "value", limit, name=f"above_{limit}")
        for limit in range(400)
    ]
    sizes = apply_checks(create_indexed_df(spark, "int", [0, 3, 1000]), rules).select(
        "id", array_size("_errors")
    )
    assert dict(sizes.collect()) == {0: None, 1: 3, 2: 400}


def test_declared_rules_find_unregistered_checks_by_name(people):
    def is_even(column):
        return make_condition(
            col(column) % 2 == 1, concat(lit("odd: "), column), f"{column}_is_odd"
        )

    declared = [declare_rule("is_even", {"column": "age"})]
    assert validate_checks(declared).has_errors
    checked = apply_checks(people, declared, custom_checks=locals())
    assert column(explode_issues(checked), "issue.message") == ["odd: 5", "odd: 5"]


@pytest.mark.parametrize(
    ("declaration", "complaint"),
    [
        ("is_not_null", "must be a mapping"),
        ({"name": "x"}, "check is missing"),
        (declare_rule("is_nice", {}), "unknown check function"),
        (
            declare_rule("is_not_null", {"column": "a"}, criticality="fatal"),
            "criticality must be",
        ),
        (declare_rule("is_not_null", {"column": None}), "missing a required argument"),
        (
            declare_rule("is_not_null", {"column": "a", "limit": 1}),
            "unexpected keyword",
        ),
        (declare_rule("is_not_null", "column: a"), "arguments must be a mapping"),
        (
            {"check": {"function": "is_not_null", "for_each_column": []}},
            "for_each_column is empty",
        ),
    ],
)
def test_malformed_rules_are_found_without_a_session(declaration, complaint):
    status = validate_checks([*DECLARED_RULES, declaration])
    assert len(status.rules) == 4
    (error,) = status.errors
    assert complaint in error
    with pytest.raises(InvalidRuleError, match=complaint):
        apply_checks(None, [declaration])


def test_a_rule_on_a_missing_column_raises_is_skipped_or_is_reported(people):
    rules = [
        rule(checks.is_not_null, "age"),
        rule(checks.is_not_null, "height", name="height_known"),
    ]
    with pytest.raises(AnalysisException):
        apply_checks(people, rules)
    assert get_errors_by_key(people, "id", rules, on_unusable="skip") == {
        3: "age_is_null"
    }
    assert (
        get_errors_by_key(people, "id", rules, on_unusable="report")[3]
        == "age_is_null,height_known"
    )


def test_a_trial_sets_aside_rules_that_raise_on_the_data(people, every_scale):
    raising = [
        rule(checks.is_not_less_than, "name", 1),
        rule(checks.is_unique, ["id"], filter="int(name) > 0"),
    ]
    raising += [
        rule(checks.regex_match, "name", "(unclosed"),
        rule(checks.is_valid_date, "name", "no format"),
    ]
    usable, unusable = split_by_trial(
        people.repartition(2), [raising[0], RULES[0], *raising[1:]]
    )
    assert (usable, [entry.rule for entry in unusable]) == (RULES[:1], raising)
