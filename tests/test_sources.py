"""Tests for readers, writers, configuration files and the rule store."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from assayer import ConfigError, InputConfig, OutputConfig, load_checks, save_checks
from assayer.plans.declared import declare_rule
from assayer.sources import files
from assayer.sources.catalog import find_tables
from assayer.sources.config import load_settings
from assayer.sources.csv_lines import infer_schemas, parse_lines
from assayer.sources.readers import read_input
from assayer.sources.rule_store import RuleTable, export_checks, rules_to_df
from assayer.sources.scratch import ScratchDirectory
from assayer.sources.writers import append_file_if_absent, store, upsert_by_month, write
from tests.support import assert_same_rows, column, frame, create_indexed_df

RULES = [
    declare_rule(
        "is_in_list",
        {"column": "day", "allowed": ["no", "01", "ä", 1.5]},
        name="z",
        user_metadata={"a": "b"},
    ),
    declare_rule(
        "is_not_null",
        {"column": "tip"},
        criticality="warn",
        filter="tip > 0",
        status="proposed",
        version=3,
    ),
]


@pytest.mark.parametrize(
    ("format", "options"),
    [
        ("parquet", {}),
        ("orc", {}),
        ("json", {}),
        ("csv", {"header": True, "inferSchema": True}),
    ],
)
def test_files_round_trip_in_each_format(spark, workspace, format, options):
    df = create_indexed_df(spark, "string", ["a", "b,c", None])
    write(df, OutputConfig(workspace.path("data"), format, options))
    assert_same_rows(
        read_input(
            spark, InputConfig(workspace.path("data"), format, options)
        ).collect(),
        df.collect(),
    )


def test_tables_and_views_are_read_by_name_with_filter_and_limit(spark, workspace):
    df = create_indexed_df(spark, "int", [5, 6, 7])
    write(df, workspace.output("numbers", as_table=True))
    df.createOrReplaceGlobalTempView("shared_numbers")

    table = workspace.table("numbers")
    for name in (table, f"spark_catalog.{table}", "global_temp.shared_numbers"):
        assert column(
            read_input(spark, InputConfig(name, filter="value > 5")), "value"
        ) == [6, 7]
    assert read_input(spark, InputConfig(table, limit=2)).count() == 2


def test_schema_evolution_requires_merge_schema(spark, workspace):
    write(frame(spark, "id int", [(7,)]), OutputConfig(workspace.table("growing")))
    evolved_df = create_indexed_df(spark, "string", ["new"])
    with pytest.raises(AnalysisException):
        write(evolved_df, OutputConfig(workspace.table("growing")))
    stored_df = store(
        evolved_df,
        OutputConfig(workspace.table("growing"), options={"mergeSchema": True}),
    )
    assert_same_rows(stored_df.collect(), [(7, None), (0, "new")])


def test_upsert_replaces_by_key_without_rewriting_other_month_partitions(
    spark, workspace
):
    def upsert(rows):
        df = frame(spark, "name string, day date, value int", rows)
        return upsert_by_month(
            df, workspace.path("series"), ["name", "day"], "day"
        ).collect()

    march, april = date(2025, 3, 31), date(2025, 4, 1)
    upsert([("a", march, 1), ("a", april, 2), (None, april, 3), ("a", None, 4)])
    march_files = sorted(Path(workspace.path("series")).glob("*2025-03-01/*"))

    expected = [
        ("a", march, 1),
        ("a", april, 2),
        (None, april, 30),
        ("a", None, 4),
        ("b", None, 5),
    ]
    assert_same_rows(upsert([(None, april, 30), ("b", None, 5)]), expected)
    assert_same_rows(upsert([]), expected)
    assert (
        march_files
        and sorted(Path(workspace.path("series")).glob("*2025-03-01/*")) == march_files
    )


def test_find_tables_matches_wildcard_patterns(spark, workspace):
    for name in ("user_a", "user_b", "other"):
        write(spark.range(1), workspace.output(name, as_table=True))
    spark.range(1).createOrReplaceTempView("user_view")

    assert find_tables(spark, [workspace.table("USER_*")], ["*_b"]) == [
        workspace.table("user_a")
    ]
    schema = f"spark_catalog.{workspace.schema}"
    assert find_tables(spark, [f"{schema[:-1]}?.o*"]) == [f"{schema}.other"]


@pytest.mark.parametrize("place", ["rules.yml", "rules.json", "folder", "table"])
def test_rules_round_trip_unchanged_and_in_order(spark, workspace, place):
    location = workspace.table("rules") if place == "table" else workspace.path(place)
    save_checks(spark, RULES[1:], location, "bills")
    save_checks(spark, RULES[:1], location, "bills")
    save_checks(spark, RULES[1:], location, "bills", mode="append")
    assert load_checks(spark, location, "bills") == RULES


def test_overwriting_rule_set_preserves_other_rule_sets(spark, workspace):
    table = RuleTable(spark, workspace.table("rules"))
    names = [f"set_{index:02}" for index in range(40)]
    table.save(
        frame(
            spark,
            "rule_set string, rule_name string",
            [(name, "old") for name in names],
        )
    )

    save_checks(spark, RULES, table.name, names[0])
    save_checks(spark, [], table.name, names[1])

    assert column(table.frame().filter("rule_name = 'old'"), "rule_set") == names[2:]
    assert (
        load_checks(spark, table.name, names[0]),
        load_checks(spark, table.name, names[1]),
    ) == (RULES, [])


def test_export_preserves_malformed_rule(spark, workspace):
    malformed_rules = [
        declare_rule("no_such_check", '{"column": ', name="broken", criticality="fatal")
    ]
    save_checks(spark, malformed_rules, workspace.table("rules"))
    export_checks(spark, workspace.table("rules"), workspace.path("export.yml"))
    assert load_checks(spark, workspace.path("export.yml")) == malformed_rules


def test_rules_to_df_expands_rule_to_one_row_per_column(spark):
    rules = [
        {
            "name": "{column}_known",
            "check": {"function": "is_not_null", "for_each_column": ["a", "b"]},
        }
    ]
    rows = (
        rules_to_df(spark, rules, "bills")
        .select("rule_set", "position", "rule_name", "arguments")
        .collect()
    )
    assert rows == [
        ("bills", 0, "a_known", '{"column": "a"}'),
        ("bills", 1, "b_known", '{"column": "b"}'),
    ]


def test_load_checks_reads_manually_edited_rule_file(spark, workspace):
    save_checks(spark, RULES, workspace.path("rules.yml"))
    Path(workspace.path("rules.yml")).write_text("[]")
    assert load_checks(spark, workspace.path("rules.yml")) == []


def test_load_settings_substitutes_variables_and_resolves_relative_paths(
    spark, workspace
):
    run_config = {
        "name": "bills",
        "checks_location": "checks.yml",
        "input_config": {"location": "${data}/bills", "format": "csv"},
        "profiler_config": {"limit": 5, "summary_stats_file": "stats.yml"},
        "warehouse": "meant for another tool",
    }
    files.write_document(
        spark,
        workspace.path("config.yml"),
        {"profiler_max_parallelism": 2, "run_configs": [run_config]},
    )

    settings = load_settings(spark, workspace.path("config.yml"), {"data": "/lake"})

    (config,) = settings.select("bills")
    assert config.input_config == InputConfig("/lake/bills", "csv")
    assert config.checks_location == workspace.path("checks.yml")
    assert config.profiler_config.summary_stats_file == workspace.path("stats.yml")
    assert (config.profiler_config.limit, settings.profiler_max_parallelism) == (5, 2)
    with pytest.raises(ConfigError, match="no run configuration named 'trips'"):
        settings.select("trips")
    with pytest.raises(ConfigError, match="variable 'data'"):
        load_settings(spark, workspace.path("config.yml"))


def make_csv_lines_df(spark, **lines_by_file):
    # The lines are synthetic test data, and some are intentionally malformed.
    lines = [
        (name, line_no, text)
        for name, texts in lines_by_file.items()
        for line_no, text in enumerate(texts, 1)
    ]
    rows = [(line_id, *line) for line_id, line in enumerate(lines)]
    return frame(
        spark, "line_id int, file_name string, line_no int, line_text string", rows
    )


def test_malformed_csv_lines_get_error_status_and_null_values(spark):
    lines_df = make_csv_lines_df(
        spark,
        a=[
            "n,day",
            "1,2025-01-31",
            ",",
            "",
            "1",
            "1,2025-01-31,",
            "+1,",
            "1,2025-02-31",
            "n,day",
        ],
    )
    rows = (
        parse_lines(lines_df, "n int, day date")
        .orderBy("line_no")
        .select("status", "n", "day")
        .collect()
    )
    rejected_rows = [("field_count", None, None)] * 2 + [("bad_value", None, None)] * 3
    assert rows == [
        ("loaded", 1, date(2025, 1, 31)),
        ("loaded", None, None),
        *rejected_rows,
    ]


def test_invalid_value_affects_inferred_type_only_in_its_own_file(spark):
    lines_df = make_csv_lines_df(
        spark, good=["a,b,", "1,1.5,", "2,NaN,", "x"], bad=["a,b", "1,2", "n/a,"]
    )
    assert_same_rows(
        infer_schemas(lines_df).collect(),
        [
            ("good", 1, "a", "bigint", 2, 0),
            ("good", 2, "b", "double", 2, 0),
            ("good", 3, None, "string", 0, 2),
            ("bad", 1, "a", "string", 2, 0),
            ("bad", 2, "b", "bigint", 1, 1),
        ],
    )


def test_scratch_directory_cleans_up_only_its_own_files(spark, tmp_path):
    (tmp_path / "mine.txt").write_text("stays")
    with ScratchDirectory(spark, parent=str(tmp_path)) as scratch:
        assert scratch.store(spark.range(3)).count() == 3
        assert len(list(tmp_path.iterdir())) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["mine.txt"]


def test_append_file_if_absent_rejects_table_format_mismatch(spark, workspace):
    output_config = workspace.output("numbers", "append", as_table=True)
    spark.range(3).write.format("orc").saveAsTable(output_config.location)
    with pytest.raises(ValueError, match="not an unpartitioned parquet table"):
        append_file_if_absent(spark.range(1), output_config, "extra")
