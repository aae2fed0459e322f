"""Tests for each CLI command, invoked as a scheduler or CI build would run it."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from assayer import ConfigError, cli, load_checks
from assayer.governance.platform import ENV_SETTING
from assayer.jobs import __main__ as jobs_command
from assayer.jobs.common import deploy_resource
from assayer.plans.declared import declare_rule
from assayer.sources.files import read_document, write_document
from assayer.sources.writers import write
from tests.support import column, frame, create_indexed_df, get_sample_dir

NOT_NULL_CHECK = declare_rule("is_not_null", {"column": "value"}, name="known")


@pytest.fixture
def run(spark):
    return lambda *args: cli.main(args, spark)


@pytest.fixture
def document(spark, workspace):
    """Provide a function that writes a YAML file to the workspace and returns its path."""

    def write_yaml(name, content):
        write_document(spark, workspace.path(name), content)
        return workspace.path(name)

    return write_yaml


@pytest.fixture
def config_file(spark, workspace, document):
    rows = [(date(2025, 4, 1), 1), (date(2025, 4, 2), 2), (date(2025, 4, 2), None)]
    workspace.store("input", frame(spark, "day date, value int", rows))
    io_configs = {
        f"{name}_config": {"location": workspace.path(name)}
        for name in ("input", "output", "metrics")
    }
    profiler_config = {
        "sample_fraction": 1,
        "summary_stats_file": "stats.yml",
        "max_missing_share": 0.5,
    }
    run_config = {
        "name": "amounts",
        "checks_location": "checks.yml",
        "profiler_config": profiler_config,
        **io_configs,
    }
    return document("config.yml", {"run_configs": [run_config]})


def test_e2e_applies_inferred_rules_and_monitor_scores_run(
    spark, run, workspace, config_file
):
    assert run("e2e", "--config", config_file) == 0
    assert read_document(spark, workspace.path("stats.yml"))["value"]["max_value"] == 2
    assert column(
        workspace.read("output").dropna(subset="_errors"), "_errors.name"
    ) == [["value_present"]]

    assert (
        run(
            "monitor",
            workspace.path("metrics"),
            "--workspace",
            workspace.root,
            "--warning-weight",
            "0",
        )
        == 0
    )
    assert column(workspace.read("table_scores"), "day_score") == [
        pytest.approx(200 / 3)
    ]
    assert column(workspace.read("spikes"), "is_spike") == [False]


def test_e2e_rejects_incomplete_config_before_profiling(
    spark, run, workspace, document
):
    incomplete_config = {
        "input_config": {"location": workspace.path("input")},
        "checks_location": "checks.yml",
    }
    with pytest.raises(ConfigError, match="lacks output_config"):
        run(
            "e2e",
            "--config",
            document("config.yml", {"run_configs": [incomplete_config]}),
        )


def test_config_error_prints_one_line_and_returns_exit_code_2(config_file, capsys):
    assert (
        cli.run_cli(["apply-checks", "--config", config_file, "--run-config", "trips"])
        == 2
    )
    assert (
        capsys.readouterr().err
        == "assayer: there is no run configuration named 'trips'\n"
    )


def test_patterns_apply_one_config_to_matching_tables(spark, run, workspace, document):
    for name in ("user_a", "user_b", "other"):
        write(
            create_indexed_df(spark, "int", [7, 7]),
            workspace.output(name, as_table=True),
        )
    template = {
        "checks_location": workspace.path("rules"),
        "profiler_config": {"detect_primary_keys": True},
    }
    options = ["--patterns", workspace.table("user_*"), "--exclude-patterns", "*_b"]

    assert (
        run(
            "e2e",
            "--config",
            document("config.yml", {"run_configs": [template]}),
            *options,
        )
        == 0
    )

    tables = {
        table.name
        for table in spark.catalog.listTables(workspace.schema)
        if not table.isTemporary
    }
    assert tables == {"user_a", "user_a_dq_output", "user_b", "other"}
    inferred_rules = load_checks(
        spark, workspace.path("rules"), workspace.table("user_a")
    )
    assert "id_unique" in [rule["name"] for rule in inferred_rules]


def test_check_days_filters_by_date_range(run, workspace, document, config_file):
    document("checks.yml", [NOT_NULL_CHECK])
    assert (
        run(
            "check-days",
            "--config",
            config_file,
            "--date-column",
            "day",
            "--first",
            "2025-04-02",
        )
        == 0
    )
    assert workspace.read("metrics").select("day", "error_row_count").collect() == [
        (date(2025, 4, 2), 1)
    ]


def test_run_supports_custom_checks_result_columns_and_metadata(
    spark, run, workspace, document, config_file
):
    (run_config,) = read_document(spark, config_file)["run_configs"]
    overrides = {
        "result_column_names": {"errors": "faults"},
        "user_metadata": {"team": "depot"},
    }
    document("config.yml", {"run_configs": [{**run_config, **overrides}]})
    document(
        "checks.yml",
        [declare_rule("avoids_suffix", {"column": "value", "suffix": "2"})],
    )

    assert (
        run(
            "--checks",
            "assayer.jobs.custom_checks",
            "apply-checks",
            "--config",
            config_file,
        )
        == 0
    )
    assert column(
        workspace.read("output").dropna(subset="faults"), "faults.user_metadata"
    ) == [[{"team": "depot"}]]
    with pytest.raises(ModuleNotFoundError):
        run("--checks", "no_such_module", "apply-checks", "--config", config_file)


def test_validate_fails_on_a_malformed_rule(run, document):
    assert run("validate", document("good.yml", [NOT_NULL_CHECK])) == 0
    assert (
        run(
            "validate",
            document("bad.yml", [{**NOT_NULL_CHECK, "criticality": "fatal"}]),
        )
        == 1
    )


def test_rule_tests_fail_when_injected_fault_is_undetected(run, workspace, monkeypatch):
    bills_path = f"{get_sample_dir('sf0.001')}/dining_bills.parquet"
    args = [
        "test-rules",
        deploy_resource(workspace, "configs/bill_rule_test.yml"),
        "--input",
        bills_path,
    ]
    monkeypatch.setenv(ENV_SETTING, "test")
    assert run(*args) == 1
    monkeypatch.setenv(ENV_SETTING, "prod")
    with pytest.raises(ConfigError, match="prod"):
        run(*args)


def test_rules_are_proposed_approved_audited_and_promoted(
    spark, run, workspace, document, config_file
):
    history_args = ["--history", workspace.path("history"), "--env", "dev"]
    audit_args = [
        "audit",
        "--config",
        config_file,
        *history_args,
        "--results",
        workspace.path("results"),
    ]
    promote_args = [
        "promote",
        *history_args,
        "--rule-table",
        workspace.table("test_rules"),
    ]
    with pytest.raises(AnalysisException):
        run(*promote_args)

    drafts_path = document(
        "drafts.yml",
        [NOT_NULL_CHECK, {**NOT_NULL_CHECK, "name": "hint", "criticality": "warn"}],
    )
    assert run("propose", drafts_path, "--rule-set", "amounts", *history_args) == 0
    assert run(*audit_args) == 0
    assert (
        run(
            "decide", "approve", "known", "hint", "--rule-set", "amounts", *history_args
        )
        == 0
    )
    assert run(*audit_args) == 1
    assert column(workspace.read("results"), "failed_rows") == [1, 1]

    assert run(*promote_args, "--report", workspace.path("report")) == 1
    assert [
        rule["name"]
        for rule in load_checks(spark, workspace.table("test_rules"), "amounts")
    ] == ["hint"]
    assert column(workspace.read("report").filter("blocked"), "rule_name") == ["known"]


def test_imports_contract_into_bootstrapped_rule_table(
    spark, run, workspace, monkeypatch
):
    monkeypatch.setenv(ENV_SETTING, "dev")
    for table_name in ("rules", "metrics", "quarantine"):
        monkeypatch.setenv(f"ASSAYER_{table_name.upper()}_SCHEMA", workspace.schema)
        monkeypatch.setenv(f"ASSAYER_{table_name.upper()}_TABLE", table_name)
    assert run("bootstrap") == 0

    contract_path = deploy_resource(workspace, "data_contracts/flowers.yml")
    assert (
        run("import-contract", contract_path, "--rule-table", workspace.table("rules"))
        == 0
    )
    assert len(load_checks(spark, workspace.table("rules"), "flowers")) == 11


def test_watch_schemas_fails_only_on_breaking_schema_change(spark, run, workspace):
    storage_args = [
        "--snapshots",
        workspace.path("snapshots"),
        "--profiles",
        workspace.path("profiles"),
    ]
    for schema, exit_code in [("a int", 0), ("a int", 0), ("a string", 1)]:
        write(
            frame(spark, schema, [(None,)]), workspace.output("watched", as_table=True)
        )
        assert run("watch-schemas", workspace.table("w*"), *storage_args) == exit_code
    assert column(workspace.read("profiles"), "data_type") == ["int", "string"]
    assert workspace.read("snapshots").count() == 3


def test_jobs_are_listed_and_run_by_name(spark, workspace, capsys):
    jobs_command.main([])
    assert "foreign_key_check: Flag each order" in capsys.readouterr().out
    jobs_command.main(
        [
            "lineitem_rule_failures",
            get_sample_dir("sf0.01"),
            "--workspace",
            workspace.root,
        ]
    )
    assert column(workspace.read("report"), "failed_rows") == [5967, 8839]
