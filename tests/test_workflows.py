"""End-to-end batch workflow tests, including the state left by rejected, interrupted and repeated runs."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from assayer import (
    WARN,
    ConfigError,
    InputConfig,
    InvalidRuleError,
    OutputConfig,
    ResultColumns,
    Run,
    RunConfig,
    apply_checks,
    check_and_save,
    check_tables,
    checks,
    cli,
    load_checks,
    rule,
    save_checks,
)
from assayer.monitoring.reports import load_run_issues
from assayer.plans.declared import declare_rule
from assayer.profiling.candidates import infer_rules
from assayer.sources.files import write_document
from assayer.sources.writers import write
from assayer.workflows.daily import DailyChecks
from assayer.workflows.expectations import (
    ExpectationFailed,
    convert_rules,
    enforce_expectations,
    to_expectations,
)
from assayer.workflows.layers import refresh_layers
from assayer.workflows.loads import check_and_save_loads
from assayer.workflows.profiler import profile_and_save
from assayer.workflows.recheck import recheck_quarantine
from tests.support import (
    NAN,
    assert_same_rows,
    column,
    get_failing_ids,
    frame,
    create_indexed_df,
    settings,
)


def make_amount_rules(min_value=0):
    return [
        rule(checks.is_not_less_than, "value", min_value, name="low"),
        rule(checks.is_not_null, "value", name="unknown", criticality=WARN),
    ]


@pytest.fixture
def config(spark, workspace):
    workspace.store("input", create_indexed_df(spark, "int", [5, None, -1, -9]))
    sinks = (
        workspace.output("silver"),
        workspace.output("quarantine"),
        workspace.output("metrics", "append"),
    )
    return RunConfig("amounts", InputConfig(workspace.path("input")), *sinks)


def read_metrics(workspace) -> dict:
    return dict(
        workspace.read("metrics").select("metric_name", "metric_value").collect()
    )


def written(workspace) -> set[str]:
    return {path.name for path in Path(workspace.root).iterdir()}


@pytest.mark.parametrize("cache_checked", [False, True])
def test_metrics_cover_both_output_and_quarantined_rows(
    spark, workspace, config, cache_checked
):
    config = replace(
        config, custom_metrics={"total": "sum(value)"}, cache_checked=cache_checked
    )
    saved = check_and_save(spark, config, make_amount_rules())

    assert (column(saved.output, "id"), column(saved.quarantine, "id")) == (
        [0, 1],
        [1, 2, 3],
    )
    expected_counts = {
        "input_row_count": 4,
        "error_row_count": 2,
        "warning_row_count": 1,
        "valid_row_count": 2,
    }
    assert read_metrics(workspace) == {**expected_counts, "total": -5}
    assert not saved.checked.storageLevel.useMemory


def test_custom_metric_supports_count_distinct(spark, workspace, config):
    check_and_save(
        spark,
        replace(config, custom_metrics={"kinds": "count(DISTINCT sign(value))"}),
        make_amount_rules(),
    )
    assert read_metrics(workspace)["kinds"] == 2


@pytest.mark.parametrize("nothing", ["false", "id < 0"])
def test_empty_input_produces_empty_tables_and_zero_counts(
    spark, workspace, config, nothing
):
    config = replace(config, input_config=replace(config.input_config, filter=nothing))
    saved = check_and_save(
        spark, config, [*make_amount_rules(), rule(checks.is_unique, ["id"])]
    )
    assert saved.output.isEmpty() and saved.quarantine.isEmpty()
    assert set(read_metrics(workspace).values()) == {0}


def test_metrics_are_correct_when_ignore_mode_skips_write(spark, workspace, config):
    write(create_indexed_df(spark, "int", [7]), config.output_config)
    saved = check_and_save(
        spark,
        replace(config, output_config=workspace.output("silver", "ignore")),
        make_amount_rules(),
    )
    assert column(saved.output, "value") == [7]
    assert read_metrics(workspace)["input_row_count"] == 4


def test_few_invalid_rows_across_partitions_produce_one_quarantine_file(
    spark, workspace, config
):
    workspace.store(
        "input",
        spark.range(800, numPartitions=8).selectExpr("id", "id % 100 - 1 AS value"),
    )
    saved = check_and_save(
        spark, replace(config, output_config=None), make_amount_rules()
    )
    assert (saved.quarantine.count(), len(saved.quarantine.inputFiles())) == (8, 1)
    assert read_metrics(workspace)["input_row_count"] == 800


def test_limited_input_is_materialized_once_for_both_sinks(spark, workspace, config):
    workspace.store(
        "input",
        spark.range(800, numPartitions=8).selectExpr("id", "id % 3 - 1 AS value"),
    )
    saved = check_and_save(
        spark,
        replace(config, input_config=replace(config.input_config, limit=50)),
        make_amount_rules(),
    )
    assert len({*column(saved.output, "id"), *column(saved.quarantine, "id")}) == 50
    assert not saved.checked.inputFiles()


def test_all_rows_are_saved_with_issues_when_quarantine_is_disabled(spark, config):
    saved = check_and_save(
        spark, replace(config, quarantine_config=None), make_amount_rules()
    )
    assert column(saved.output.filter("_errors IS NULL"), "id") == [0, 1]
    assert saved.output.count() == 4


def test_invalid_config_for_one_table_aborts_before_any_write(spark, workspace, config):
    save_checks(
        spark,
        [declare_rule("is_not_null", {"column": "value"})],
        workspace.path("rules"),
        "amounts",
    )
    save_checks(spark, [declare_rule("is_nice", {})], workspace.path("rules"), "broken")
    valid_config = replace(config, checks_location=workspace.path("rules"))

    with pytest.raises(InvalidRuleError):
        check_tables(spark, [valid_config, replace(valid_config, name="broken")])
    with pytest.raises(ConfigError, match="lacks output_config.location"):
        check_tables(
            spark, [valid_config, replace(valid_config, output_config=OutputConfig(""))]
        )
    with pytest.raises(ConfigError, match="one location for output and quarantine"):
        check_tables(
            spark,
            [
                valid_config,
                replace(valid_config, quarantine_config=valid_config.output_config),
            ],
        )
    assert written(workspace) == {"input", "rules"}


def test_run_issues_are_located_from_run_metrics(spark, workspace, config):
    config = replace(config, quarantine_config=workspace.output("quarantine", "append"))
    for name, min_value in [("strict", 0), ("lenient", -5)]:
        check_and_save(
            spark,
            config,
            make_amount_rules(min_value),
            run=Run(name, ResultColumns("faults", "doubts")),
        )

    issues_df = load_run_issues(
        workspace.read("metrics").filter("run_name = 'lenient'")
    )
    rows = issues_df.select("run_name", "id", "issue.name", "run_failed_rows").collect()
    assert_same_rows(rows, [("lenient", 3, "low", 1), ("lenient", 1, "unknown", 1)])


def test_load_run_issues_reads_all_tables_or_raises_above_max_tables(
    spark, workspace, config
):
    for name in ("north", "south"):
        check_and_save(
            spark,
            replace(config, quarantine_config=workspace.output(name)),
            make_amount_rules(),
            run=Run(name),
        )

    assert (
        column(load_run_issues(workspace.read("metrics"), max_tables=2), "run_name")
        == ["north"] * 3 + ["south"] * 3
    )
    with pytest.raises(ValueError, match="fewer runs"):
        load_run_issues(workspace.read("metrics"), max_tables=1)


def test_layers_are_views_and_transform_runs_before_checks(spark, config):
    saved = refresh_layers(
        spark,
        replace(config, strict_split=True),
        make_amount_rules(),
        lambda df: df.filter("id < 3"),
    )
    assert (
        spark.table("amounts_bronze").count(),
        spark.table("amounts_checked").count(),
    ) == (4, 3)
    assert (column(saved.output, "id"), column(saved.quarantine, "id")) == ([0], [1, 2])


def test_recheck_matches_fresh_split_and_is_idempotent(spark, config):
    saved = check_and_save(spark, config, make_amount_rules())
    for released_ids in ([2], []):
        assert (
            column(
                recheck_quarantine(spark, config, make_amount_rules(-5), ["id"]), "id"
            )
            == released_ids
        )
        assert (column(saved.output, "id"), column(saved.quarantine, "id")) == (
            [0, 1, 2],
            [1, 3],
        )
    with pytest.raises(ValueError, match="other rows"):
        recheck_quarantine(spark, config, [rule(checks.is_unique, ["id"])], ["id"])


def test_recheck_rejects_append_only_quarantine(spark, config):
    saved = check_and_save(spark, config, make_amount_rules())
    append_config = replace(
        config, quarantine_config=replace(config.quarantine_config, mode="append")
    )
    with pytest.raises(ConfigError, match="overwrite"):
        recheck_quarantine(spark, append_config, make_amount_rules(-5), ["id"])
    assert (column(saved.output, "id"), column(saved.quarantine, "id")) == (
        [0, 1],
        [1, 2, 3],
    )


def test_recheck_reports_quarantine_backup_path_when_rewrite_fails(spark, config):
    check_and_save(spark, config, make_amount_rules())
    invalid_sink = replace(config.quarantine_config, partition_by=["no_such_column"])
    with pytest.raises(AnalysisException) as exc_info:
        recheck_quarantine(
            spark,
            replace(config, quarantine_config=invalid_sink),
            make_amount_rules(-5),
            ["id"],
        )
    backup_path = exc_info.value.__notes__[0].rpartition(" is in ")[2]
    assert column(spark.read.parquet(backup_path), "id") == [1, 2, 3]


def test_daily_run_overwrites_only_its_date_range(spark, workspace):
    days = [date(2025, 4, day) for day in (1, 2, 3)]
    job = DailyChecks(
        make_amount_rules(), "day", workspace.path("results"), workspace.path("metrics")
    )
    job.run(frame(spark, "day date, value int", [(day, -1) for day in days]))

    corrected_df = frame(
        spark, "day date, value int", [(day, 1) for day in days for _ in range(2)]
    )
    job.save_results(
        corrected_df, days[1], days[1]
    )  # Simulate a run interrupted before writing metrics
    results_df, metrics_df = job.run(corrected_df, days[1], days[1])

    assert column(results_df, "value") == [-1, -1, 1, 1]
    counts = (
        metrics_df.orderBy("day").select("input_row_count", "error_row_count").collect()
    )
    assert counts == [(1, 1), (2, 0), (1, 1)]


def test_expectations_reject_same_rows_as_source_rules(spark):
    df = frame(
        spark,
        "id int, n double, s string",
        [(0, 1.0, "it's"), (1, NAN, ""), (2, None, None), (3, -1.0, "7")],
    )
    rules = [
        rule(checks.is_not_null, "n"),
        rule(checks.is_not_null_and_not_empty, "s"),
        rule(checks.is_in_list, "s", ["it's", None]),
        rule(checks.is_in_range, "n", 0, 1.5),
        rule(checks.is_not_less_than, "n", 0),
        rule(checks.is_not_greater_than, "n", 0, filter="s <> ''"),
        rule(checks.regex_match, "s", r"\d"),
        rule(checks.sql_expression, "n > 0 OR id = 2", negate=True),
    ]
    for dq_rule, expectation in zip(rules, to_expectations(rules)):
        assert (
            column(df.filter(~expectation.holds), "id")
            == get_failing_ids(df, dq_rule)
            != []
        )


def test_expectations_apply_keep_drop_and_fail_actions(spark, workspace):
    df = create_indexed_df(spark, "int", [5, None, -1])
    with pytest.raises(ExpectationFailed):
        enforce_expectations(
            df,
            to_expectations(make_amount_rules(), {"unknown": "fail"}),
            workspace.output("target"),
        )
    assert not written(workspace)

    report_df = enforce_expectations(
        df, to_expectations(make_amount_rules()), workspace.output("target")
    )
    assert_same_rows(
        report_df.collect(), [("low", "drop", 2, 1, 2), ("unknown", "keep", 2, 1, 2)]
    )


def test_inferred_rules_convert_to_expectations(spark):
    rules = infer_rules(create_indexed_df(spark, "int", [1, 2, 3]))
    new_df = create_indexed_df(spark, "int", [2, 4, None])
    valid_df = new_df
    for expectation in to_expectations(rules):
        valid_df = valid_df.filter(expectation.condition)
    assert (
        column(valid_df, "id")
        == column(apply_checks(new_df, rules).filter("_errors IS NULL"), "id")
        == [0]
    )


def test_checked_view_reflects_inserts_at_every_scale(
    spark, workspace, config, every_scale
):
    table = workspace.output("bronze", as_table=True)
    write(create_indexed_df(spark, "int", [1, 2, 3]), table)
    rules = [
        rule(checks.is_unique, ["value"], name="repeated"),
        rule(checks.foreign_key, ["id"], ["id"], "known", name="unknown"),
        rule(checks.is_aggr_not_greater_than, "value", 2.2, "avg", name="mean"),
        rule(
            checks.is_aggr_not_greater_than,
            "id",
            2.2,
            "median",
            group_by=["value"],
            name="median",
        ),
    ]
    config = replace(config, input_config=InputConfig(table.location))
    assert refresh_layers(
        spark, config, rules, ref_dfs={"known": spark.range(3)}
    ).quarantine.isEmpty()

    spark.sql(f"INSERT INTO {table.location} VALUES (3, 3)")
    assert dict(
        spark.table("amounts_checked").select("id", "_errors.name").collect()
    ) == {
        0: ["mean"],
        1: ["mean"],
        2: ["repeated", "mean", "median"],
        3: ["repeated", "unknown", "mean", "median"],
    }


def test_profiler_reads_all_rows_by_default(spark, workspace, config):
    input_df = workspace.store("input", spark.range(20_000))
    profile_result = profile_and_save(
        spark, replace(config, checks_location=workspace.path("rules.yml"))
    )
    assert profile_result.statistics[0].row_count == 20_000
    assert get_failing_ids(input_df, *profile_result.rules) == []


def test_saved_sample_replaces_existing_directory_only_in_overwrite_mode(
    spark, workspace, config
):
    workspace.store("sample", spark.range(100, 105))
    options = replace(
        config.profiler_config, limit=2, sample_location=workspace.path("sample")
    )
    config = replace(
        config, checks_location=workspace.path("rules.yml"), profiler_config=options
    )
    with pytest.raises(AnalysisException, match="already exists"):
        profile_and_save(spark, config)
    assert workspace.read("sample").count() == 5

    profile_and_save(
        spark,
        replace(config, profiler_config=replace(options, sample_mode="overwrite")),
    )
    assert workspace.read("sample").count() == 2


@pytest.mark.parametrize(
    ("rows", "failures"), [("false", [1, 1, 0]), ("true", [0, 1, 1])]
)
def test_table_level_failures_are_recorded_even_without_matching_rows(
    spark, workspace, config, rows, failures
):
    rules = [
        rule(checks.is_aggr_not_less_than, "*", 1, name="not_empty"),
        rule(
            checks.is_aggr_not_less_than,
            "*",
            1,
            name="has_large",
            filter="value > 100",
            criticality=WARN,
        ),
        rule(checks.is_aggr_not_greater_than, "*", 2, name="few"),
    ]
    check_and_save(
        spark,
        replace(config, input_config=replace(config.input_config, filter=rows)),
        rules,
    )
    assert [
        read_metrics(workspace)[f"table_rule_failed:{dq_rule.name}"]
        for dq_rule in rules
    ] == failures


@pytest.mark.parametrize("as_table", [False, True])
def test_rejected_and_deprecated_rules_are_stored_but_not_applied(
    spark, workspace, config, as_table
):
    location = workspace.table("rules") if as_table else workspace.path("rules")
    for status, limit in {"rejected": 9, "deprecated": 9, "approved": -5}.items():
        definition = declare_rule(
            "is_not_less_than", {"column": "value", "limit": limit}, status=status
        )
        save_checks(spark, [definition], location, config.name, mode="append")
    assert column(
        check_and_save(spark, replace(config, checks_location=location)).quarantine,
        "id",
    ) == [3]
    assert len(load_checks(spark, location, config.name, with_retired=True)) == 3


@pytest.mark.parametrize(
    "command",
    [
        "check-days --date-column day",
        "check-loads --load-column day --loads 2025-04-01",
    ],
)
def test_scheduled_commands_load_reference_tables_and_custom_checks_from_config(
    spark, workspace, command
):
    workspace.store(
        "input",
        frame(
            spark, "day date, code string", [(date(2025, 4, 1), code) for code in "aBc"]
        ),
    )
    workspace.store("codes", create_indexed_df(spark, "string", "aB"))
    fk_rule = declare_rule(
        "foreign_key",
        {"columns": ["code"], "ref_columns": ["value"], "ref_df_name": "codes"},
    )
    save_checks(
        spark,
        [fk_rule, declare_rule("is_lower", {"column": "code"})],
        workspace.path("rules.yml"),
    )
    run_config = {
        **{
            f"{role}_config": {"location": workspace.path(role)}
            for role in ("input", "output", "metrics")
        },
        "checks_location": "rules.yml",
        "reference_tables": {"codes": {"location": workspace.path("codes")}},
        "custom_checks": {"is_lower": "assayer.jobs.custom_checks:has_no_capitals"},
    }
    write_document(spark, workspace.path("config.yml"), {"run_configs": [run_config]})
    cli.main([*command.split(), "--config", workspace.path("config.yml")], spark)
    assert column(workspace.read("output").filter("_errors IS NOT NULL"), "code") == [
        "B",
        "c",
    ]


@pytest.mark.parametrize("as_table", [False, True])
def test_reprocessing_load_overwrites_only_its_results(
    spark, workspace, config, as_table
):
    sinks = (
        workspace.output(name, as_table=as_table) for name in ("silver", "quarantine")
    )
    config = RunConfig("loads", config.input_config, *sinks)
    for value, loads in ((-1, ["a/1", "b"]), (1, ["a/1", "c"])):
        workspace.store(
            "input",
            frame(
                spark,
                "load string, value int",
                [(load, value) for load in ("a/1", "b", "c")],
            ),
        )
        saved = check_and_save_loads(spark, config, "load", loads, make_amount_rules())
    assert (column(saved.output, "load"), column(saved.quarantine, "load")) == (
        ["a/1", "c"],
        ["b"],
    )


def test_length_and_time_rules_convert_to_expectations_in_any_time_zone(spark):
    now = datetime(2025, 4, 30)
    rows = [
        (0, "30.04.2025 00:00", now),
        (1, "30.04.2025 00:01", now.replace(second=1)),
        (2, "31.04.2099 00:00", None),
    ]
    df = frame(
        spark,
        "id int, text string, at timestamp_ntz",
        [*rows, (3, "2099-01-01", None), (4, None, None)],
    )
    cases = [
        (rule(checks.length_bounds, "text", 11, 16), [3]),
        (rule(checks.is_valid_date, "text"), [0, 1, 2]),
        (rule(checks.is_valid_timestamp, "text", "dd.MM.yyyy HH:mm"), [2, 3]),
        (rule(checks.is_valid_date, "at"), []),
        (rule(checks.is_not_in_future, "text", format="dd.MM.yyyy HH:mm"), [1]),
        (rule(checks.is_not_in_future, "text"), [3]),
        (rule(checks.is_not_in_future, "at"), [1]),
        (rule(checks.is_not_in_future, "at", offset=1), []),
    ]
    unsupported_rules = [
        rule(checks.is_unique, ["id"], name="key"),
        rule(checks.sql_expression, "id < max(id) OVER ()", name="top"),
    ]
    expectations, skipped_rules = convert_rules(
        [*(dq_rule for dq_rule, _ in cases), *unsupported_rules], as_of=now
    )
    assert list(skipped_rules) == ["key", "top"]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        for (dq_rule, expected_ids), expectation in zip(
            cases, expectations, strict=True
        ):
            assert (
                column(df.filter(~expectation.holds), "id")
                == get_failing_ids(df, dq_rule, run=Run(as_of=now))
                == expected_ids
            )
