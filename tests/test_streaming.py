"""Streaming tests: parity with batch results and exactly-once output across restarts, crashes and replays."""

from __future__ import annotations

import shutil
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from assayer import (
    WARN,
    ConfigError,
    InputConfig,
    Run,
    RunConfig,
    apply_checks,
    check_and_save,
    checks,
    get_valid,
    rule,
)
from assayer.governance.enforcement import enforce_in_transit
from assayer.governance.history import HISTORY_SCHEMA
from assayer.monitoring.metrics import save_metrics
from assayer.profiling.anomaly import ModelRegistry, train
from assayer.runtime import get_shared_dir
from assayer.sources.readers import read_input
from assayer.sources.writers import update_series, write
from assayer.streaming import checking, rates, uniqueness
from assayer.streaming.listener import MetricsListener
from assayer.streaming.rates import HourlyRates
from assayer.streaming.scoring import get_pinned_model
from assayer.streaming.sinks import await_all, checkpoint_of, start_sink
from assayer.workflows import checker
from tests.conftest import SCALES
from tests.support import assert_same_rows, column, frame, create_indexed_df, settings

SCHEMA = "id int, value int"
RULES = [
    rule(checks.is_not_less_than, "value", 0),
    rule(checks.is_not_null, "value", criticality=WARN),
]


@pytest.fixture
def land(spark, workspace):
    """Return a function that appends rows to the landing directory as a single file."""
    return lambda rows, schema=SCHEMA: write(
        frame(spark, schema, rows).coalesce(1), workspace.output("in", "append")
    )


@pytest.fixture
def config(workspace):
    source = InputConfig(
        workspace.path("in"), options={"maxFilesPerTrigger": 1}, is_streaming=True
    )
    return RunConfig(
        "amounts",
        source,
        workspace.stream_output("silver"),
        workspace.stream_output("quarantine"),
    )


def with_table_sinks(config, workspace):
    silver, quarantine = (
        workspace.stream_output(name, as_table=True)
        for name in ("silver", "quarantine")
    )
    return replace(config, output_config=silver, quarantine_config=quarantine)


def inject_crash_before_commit(patch, module):
    """Make a micro-batch fail after all its writes, just before Spark would commit it."""
    original_save = module.save_results

    def save_and_crash(*args):
        original_save(*args)
        raise OSError("a crash made up for the test")

    patch.setattr(module, "save_results", save_and_crash)


def read_input_counts(workspace) -> list:
    metrics_df = workspace.read("metrics").filter("metric_name = 'input_row_count'")
    return metrics_df.orderBy("batch_no").select("batch_no", "metric_value").collect()


@pytest.mark.parametrize("as_tables", [False, True])
def test_each_run_reads_input_incrementally(spark, workspace, config, land, as_tables):
    config = with_table_sinks(config, workspace) if as_tables else config
    for new_rows in ([(1, 5), (2, -5), (2, -5)], [(3, None)], None):
        if new_rows:
            land(new_rows)
        saved = check_and_save(spark, config, RULES)
    assert (column(saved.output, "id"), column(saved.quarantine, "id")) == (
        [1, 3],
        [2, 2, 3],
    )


def test_replaying_uncommitted_batch_is_idempotent(spark, workspace, config, land):
    config = replace(config, quarantine_config=None)
    land([(1, 5), (2, -5)])
    check_and_save(spark, config, RULES)

    replay_checkpoint = workspace.path("uncommitted")
    shutil.copytree(
        checkpoint_of(config.output_config),
        replay_checkpoint,
        ignore=shutil.ignore_patterns("commits"),
    )
    output = replace(
        config.output_config, options={"checkpointLocation": replay_checkpoint}
    )
    assert column(
        check_and_save(spark, replace(config, output_config=output), RULES).output, "id"
    ) == [1, 2]


@pytest.mark.parametrize("as_tables", [False, True])
def test_crash_does_not_duplicate_rows_or_metrics(
    spark, workspace, config, land, monkeypatch, as_tables
):
    config = with_table_sinks(config, workspace) if as_tables else config
    config = replace(config, metrics_config=workspace.output("metrics", "append"))
    land([(1, 5), (2, -5)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_crash_before_commit(patch, checker)
        check_and_save(spark, config, RULES)

    land([(3, None)])
    saved = check_and_save(spark, config, RULES)

    assert (column(saved.output, "id"), column(saved.quarantine, "id")) == (
        [1, 3],
        [2, 3],
    )
    assert read_input_counts(workspace) == [(0, 2), (1, 1)]


def test_dataset_rules_are_evaluated_per_micro_batch(spark, config, land):
    land([(1, 7), (2, 7), (3, 8)])
    land([(4, 8)])
    rules = [rule(checks.is_unique, ["value"])]
    assert column(check_and_save(spark, config, rules).quarantine, "id") == [1, 2]
    with pytest.raises(ValueError, match="need a batch"):
        apply_checks(read_input(spark, config.input_config), rules)


@pytest.mark.parametrize("as_tables", [False, True])
def test_batch_wise_stream_allows_adding_and_removing_dataset_rules(
    spark, workspace, config, land, as_tables
):
    config = with_table_sinks(config, workspace) if as_tables else config
    for run_index, rules in enumerate(
        [RULES, [*RULES, rule(checks.is_unique, ["value"])], RULES]
    ):
        land([(run_index, 5), (run_index, -5)])
        saved = check_and_save(spark, replace(config, batch_wise=run_index == 0), rules)
    assert column(saved.output, "id") == column(saved.quarantine, "id") == [0, 1, 2]


def test_non_batch_wise_stream_rejects_dataset_rule_without_data_loss(
    spark, config, land
):
    land([(1, 5)])
    check_and_save(spark, config, RULES)
    land([(2, 5)])
    with pytest.raises(ConfigError, match="didn't begin batch-wise"):
        check_and_save(spark, config, [rule(checks.is_unique, ["value"])])
    assert column(check_and_save(spark, config, RULES).output, "id") == [1, 2]


def test_time_dependent_rule_uses_one_query_for_both_sinks(spark, config, land):
    land(
        [(1, datetime(2020, 1, 1)), (2, datetime(2999, 1, 1))],
        "id int, at timestamp_ntz",
    )
    stream_df = read_input(spark, config.input_config)
    timestamp_checker = checker.Checker(config, [rule(checks.is_not_in_future, "at")])
    queries, saved = checking.start_checks(stream_df, timestamp_checker, Run())
    await_all(queries)
    assert (
        len(queries),
        column(saved.output, "id"),
        column(saved.quarantine, "id"),
    ) == (1, [1], [2])


def test_stream_is_checked_against_static_reference_data(spark, config, land):
    land([(1, 7), (2, 9), (3, None)])
    fk_rule = rule(checks.foreign_key, ["value"], ["value"], "register")
    saved = check_and_save(
        spark,
        config,
        [fk_rule],
        ref_dfs={"register": create_indexed_df(spark, "int", [7, 7])},
    )
    assert (column(saved.output, "id"), column(saved.quarantine, "id")) == ([1, 3], [2])


@pytest.mark.parametrize("as_table", [False, True])
def test_sink_schema_evolves_and_rule_is_skipped_until_column_exists(
    spark, workspace, config, land, as_table
):
    source = replace(config.input_config, schema_location=workspace.path("schema.json"))
    config = RunConfig(
        "growing",
        source,
        workspace.stream_output("checked", as_table=as_table, mergeSchema="true"),
    )
    rules = [rule(checks.is_not_null, "extra")]
    land([(1, 5)])
    check_and_save(spark, config, rules, on_unusable="skip")
    land([(2, 5, "x"), (3, 5, None)], f"{SCHEMA}, extra string")
    check_and_save(spark, config, rules, on_unusable="skip")

    output_df = read_input(
        spark, InputConfig(config.output_config.location, options={"mergeSchema": True})
    )
    expected = [(1, None, None), (2, "x", None), (3, None, ["extra_is_null"])]
    assert_same_rows(
        output_df.select("id", "extra", "_errors.name").collect(), expected
    )


def test_stored_rules_unusable_on_stream_are_skipped_on_every_restart(
    spark, config, land
):
    definitions = {
        "usable": ("is_not_less_than", '{"column": "value", "limit": 0}'),
        "stateful": ("is_unique", '{"columns": ["id"]}'),
        "raises_on_the_last_row": ("sql_expression", '{"expression": "1 / value > 0"}'),
    }
    history_rows = [
        (
            index,
            "prod",
            config.name,
            name,
            1,
            "approved",
            None,
            *definition,
            None,
            datetime(2025, 4, 1),
        )
        for index, (name, definition) in enumerate(definitions.items())
    ]
    for new_rows in ([(1, 5)] * 20_000 + [(2, 0)], [(3, -5)]):
        land(new_rows)
        saved, skipped_df = enforce_in_transit(
            spark, frame(spark, HISTORY_SCHEMA, history_rows), "prod", config
        )
        assert column(skipped_df, "rule_name") == ["raises_on_the_last_row", "stateful"]
    assert (saved.output.count(), column(saved.quarantine, "id")) == (20_001, [3])


def test_streaming_sinks_require_append_mode_and_separate_checkpoints(
    spark, workspace, config, land
):
    land([(1, 5)])
    invalid_configs = {
        "lacks the option checkpointLocation": workspace.output("quarantine", "append"),
        "can't share a checkpoint": replace(
            config.quarantine_config, options=config.output_config.options
        ),
        "must have mode append": replace(config.quarantine_config, mode="overwrite"),
    }
    for expected_error, quarantine in invalid_configs.items():
        with pytest.raises(ConfigError, match=expected_error):
            check_and_save(spark, replace(config, quarantine_config=quarantine), RULES)
    assert not spark.streams.active


def test_duplicates_are_quarantined_within_and_across_batches_and_after_crash(
    spark, config, land, monkeypatch
):
    def run_deduplication():
        query, saved = uniqueness.start_deduplication(
            read_input(spark, config.input_config), ["id"], config
        )
        await_all([query])
        return saved

    land([(1, 0), (1, 0), (2, 0), (None, 0)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_crash_before_commit(patch, uniqueness)
        run_deduplication()
    land([(2, 0), (2, 0), (3, 0), (None, 0)])
    saved = run_deduplication()

    assert (column(saved.output, "id"), column(saved.quarantine, "id")) == (
        [None, None, 1, 2, 3],
        [1, 2, 2],
    )


def test_listener_records_metrics_for_every_batch_of_user_started_stream(
    spark, workspace, config, land
):
    land([(1, 5), (2, -5)])
    land([(3, -5), (4, -5)])
    config = replace(config, metrics_config=workspace.output("metrics", "append"))
    run = Run("own_stream")
    checked_df = apply_checks(read_input(spark, config.input_config), RULES, run=run)

    with MetricsListener(spark, config, run) as listener:
        listener.await_metrics(
            start_sink(get_valid(listener.observe(checked_df)), config.output_config)
        )

    assert read_input_counts(workspace) == [(0, 2), (1, 2)]
    assert column(workspace.read("silver"), "id") == [1]


def test_hourly_rates_count_late_rows_once_and_evict_closed_windows(
    spark, workspace, config, land
):
    hourly_rates = HourlyRates("id", "at", "arrived", max_days_late=2)
    output = workspace.stream_output("rates")

    def update_rates(arrival_day, rows):
        land(
            [(*row, date(2025, 4, arrival_day)) for row in rows],
            f"{SCHEMA}, at timestamp_ntz, arrived date",
        )
        query = hourly_rates.start(
            apply_checks(read_input(spark, config.input_config), RULES), output
        )
        await_all([query])
        return query

    midnight = datetime(2025, 4, 1)
    night = datetime(2025, 4, 3, 23, 59)
    later = datetime(2025, 4, 20, 12)
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        update_rates(
            3,
            [
                (1, 5, midnight),
                (1, 5, midnight),
                (2, 5, night),
                (3, 5, datetime(2030, 1, 1)),
                (4, 5, None),
            ],
        )
        update_rates(
            3, [(1, 5, midnight), (5, -5, midnight), (6, -5, datetime(2025, 3, 31, 23))]
        )
        last_query = update_rates(20, [(7, 5, later)])

    rate_rows = (
        workspace.read("rates")
        .select("hour_start", "row_count", "failure_rate")
        .collect()
    )
    assert_same_rows(
        rate_rows,
        [(midnight, 2, 0.5), (night.replace(minute=0), 1, 0.0), (later, 1, 0.0)],
    )
    assert {
        operator.numRowsTotal for operator in last_query.lastProgress.stateOperators
    } == {1}


def test_resumed_stream_keeps_pinned_model_version(spark, workspace):
    registry = ModelRegistry(spark, workspace.path("models"))
    sink = workspace.stream_output("scored")
    for _ in range(2):
        registry.register(
            "amounts", train(create_indexed_df(spark, "int", [1, 2, 3]), ["value"])
        )
        assert get_pinned_model(registry, "amounts", sink).version == 1
    assert (
        get_pinned_model(
            registry, "amounts", workspace.stream_output("rescored")
        ).version
        == 2
    )


def corrupt_data_files(*directories: str) -> dict[Path, bytes]:
    """Corrupt every Parquet data file so that reading it fails, and return the original contents by path."""
    originals = {
        file: file.read_bytes()
        for root in directories
        for file in Path(root).rglob("[!.]*.parquet")
    }
    for file in originals:
        file.write_bytes(b"damaged on purpose")
    return originals


def test_restart_does_not_reread_processed_files(spark, workspace, config, land):
    land([(1, 5)])
    check_and_save(spark, config, RULES)
    corrupt_data_files(workspace.path("in"))
    check_and_save(spark, config, RULES)
    land([(2, 5, "x")], f"{SCHEMA}, extra string")
    assert_same_rows(
        check_and_save(spark, config, RULES).output.collect(),
        [(1, 5, None), (2, 5, "x")],
    )


def test_long_running_stream_does_not_read_past_output_or_leak_temp_files(
    spark, workspace, config
):
    config, shared_dir = replace(
        config, metrics_config=workspace.output("metrics", "append")
    ), Path(get_shared_dir(spark))

    def run_deduplication(first_id: int, num_batches: int):
        ids_df = spark.range(
            first_id, first_id + num_batches, numPartitions=num_batches
        )
        write(
            ids_df.selectExpr("explode(array(id, 0)) AS id"),
            workspace.output("in", "append"),
        )
        query, saved = uniqueness.start_deduplication(
            read_input(spark, config.input_config), ["id"], config
        )
        await_all([query])
        return saved

    files_before = {file for file in shared_dir.rglob("*") if file.is_file()}
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        run_deduplication(1, num_batches=19)
        originals = corrupt_data_files(
            *map(workspace.path, ("silver", "quarantine", "metrics"))
        )
        with settings(spark, SCALES["shuffled"]):
            saved = run_deduplication(20, num_batches=2)
    for file, content in originals.items():
        file.write_bytes(content)

    assert {file for file in shared_dir.rglob("*") if file.is_file()} <= files_before
    assert (column(saved.output, "id"), column(saved.quarantine, "id")) == (
        list(range(22)),
        [0] * 20,
    )
    assert read_input_counts(workspace) == [(batch_no, 2) for batch_no in range(21)]
    assert (
        len(
            list(Path(workspace.path("silver")).glob("batch_run_date=*/batch_run_id=*"))
        )
        == 21
    )


def test_hourly_rates_use_one_state_store_and_rewrite_one_day_idempotently(
    spark, workspace, config, land, monkeypatch
):
    hourly_rates = HourlyRates("id", "at", "arrived")
    output = workspace.stream_output("rates")

    def update_rates(*rows):
        if rows:
            land(
                [(*row, row[2].date()) for row in rows],
                f"{SCHEMA}, at timestamp_ntz, arrived date",
            )
        query = hourly_rates.start(
            apply_checks(read_input(spark, config.input_config), RULES), output
        )
        await_all([query])
        return query

    def update_and_crash(*args):
        update_series(*args)
        raise OSError("a crash made up for the test")

    monday = datetime(2025, 4, 7, 9)
    tuesday = datetime(2025, 4, 8, 9)
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        update_rates((1, 5, monday), (2, 5, tuesday))
        corrupt_data_files(workspace.path("rates/day_start=2025-04-07"))
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(rates, "update_series", update_and_crash)
            update_rates((2, 5, tuesday), (3, -5, tuesday))
        assert len(update_rates().lastProgress.stateOperators) == 1
    assert workspace.read("rates/day_start=2025-04-08").select(
        "row_count", "failed_rows"
    ).collect() == [(2, 1)]


def test_replayed_batch_does_not_duplicate_metrics_in_catalog_table(spark, workspace):
    config = RunConfig(
        metrics_config=workspace.output("metrics", "append", as_table=True)
    )
    for batch_no in (None, 0, 1, 1, None):
        save_metrics(
            spark,
            {"input_row_count": 1},
            Run(id="same/stream", batch_no=batch_no),
            config,
        )
    assert column(spark.table(config.metrics_config.location), "batch_no") == [
        None,
        None,
        0,
        1,
    ]
