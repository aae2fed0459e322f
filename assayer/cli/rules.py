"""CLI commands for managing the rule lifecycle, from draft to production."""

from __future__ import annotations

import logging
import os
from argparse import Namespace

from pyspark.sql import SparkSession

from assayer.cli.options import Commands
from assayer.governance.data_contracts import DataContract
from assayer.governance.history import RuleHistory
from assayer.governance.platform import ENV_SETTING, ENVIRONMENTS, Platform
from assayer.governance.promotion import merge_rule_set, promote_safe_changes
from assayer.governance.regression import RuleTest
from assayer.plans.declared import require_unique_names, validate_checks
from assayer.plans.rules import CRITICALITIES, ERROR
from assayer.sources.config import InputConfig, OutputConfig, build_section
from assayer.sources.files import read_document
from assayer.sources.readers import read_input
from assayer.sources.rule_store import DEFAULT_RULE_SET, RuleTable, load_checks
from assayer.sources.writers import write

logger = logging.getLogger(__name__)

_REVIEW_ACTIONS = {
    "approve": RuleHistory.approve,
    "reject": RuleHistory.reject,
    "deprecate": RuleHistory.deprecate,
}


def bootstrap(spark: SparkSession, arguments: Namespace) -> None:
    """Create the rule, metrics and quarantine tables specified by the ASSAYER_* environment variables."""
    Platform.from_settings().bootstrap(spark)


def validate(spark: SparkSession, arguments: Namespace) -> int:
    """Validate a rule set without reading data; fails if a rule is malformed."""
    status = validate_checks(load_checks(spark, arguments.location, arguments.rule_set))
    for error in status.errors:
        logger.error(error)
    return int(status.has_errors)


def test_rules(spark: SparkSession, arguments: Namespace) -> int:
    """Inject faults into clean rows; fails if a rule set misses a fault or rejects a clean row."""
    rule_test = build_section(RuleTest, read_document(spark, arguments.test_file))
    df = read_input(spark, InputConfig(arguments.input, arguments.format))
    failures = (
        rule_test.run(df, os.environ.get(ENV_SETTING)).filter("NOT passed").collect()
    )
    for rule_set, fault, tested_rows, caught_rows, _ in failures:
        logger.error(
            "rule set %s caught %d of %d rows with fault %s",
            rule_set,
            caught_rows,
            tested_rows,
            fault,
        )
    return int(bool(failures))


def import_contract(spark: SparkSession, arguments: Namespace) -> None:
    """Generate rules from a data contract, and merge them into the rule set named after its dataset."""
    contract = DataContract.load(spark, arguments.contract_file, arguments.dataset)
    generated = contract.rules(arguments.criticality)
    for entry in generated.skipped:
        logger.warning(
            "expectation %s can't be run as it stands: %s",
            entry["name"],
            entry["description"],
        )
    merge_rule_set(
        RuleTable(spark, arguments.rule_table),
        contract.dataset["name"],
        generated.rules,
    )


def propose(spark: SparkSession, arguments: Namespace) -> None:
    """Submit each named rule in a file for review as a new version."""
    history = RuleHistory(spark, arguments.history)
    for declaration in require_unique_names(
        load_checks(spark, arguments.location, arguments.rule_set)
    ):
        history.propose(arguments.env, arguments.rule_set, declaration)


def decide(spark: SparkSession, arguments: Namespace) -> None:
    """Approve or reject proposed rules, or deprecate active rules."""
    history = RuleHistory(spark, arguments.history)
    for rule_name in arguments.rule_names:
        _REVIEW_ACTIONS[arguments.decision](
            history, arguments.env, arguments.rule_set, rule_name
        )


def promote(spark: SparkSession, arguments: Namespace) -> int:
    """Merge an environment's safe rule changes into a rule table; fails if any change is blocked."""
    target_table = RuleTable(spark, arguments.rule_table)
    target_table.create()
    plan_df = promote_safe_changes(
        RuleHistory(spark, arguments.history).frame(must_exist=True),
        arguments.env,
        target_table,
    )
    if arguments.report:
        write(plan_df, OutputConfig(arguments.report))
    if blocked_count := plan_df.filter("blocked").count():
        logger.error(
            "%d changes are malformed or could reject more rows, and were not promoted",
            blocked_count,
        )
    return int(blocked_count > 0)


def add_commands(registry: Commands) -> None:
    """Register this module's commands and their options."""
    commands = (
        bootstrap,
        validate,
        test_rules,
        import_contract,
        propose,
        decide,
        promote,
    )
    parsers = {command: registry.add(command) for command in commands}
    for command in (validate, propose):
        parsers[command].add_argument("location", help="a rule file, folder or table")
    for command in (validate, propose, decide):
        parsers[command].add_argument("--rule-set", default=DEFAULT_RULE_SET)
    for command in (propose, decide, promote):
        parsers[command].add_argument(
            "--history", required=True, help="the table or folder with the rule history"
        )
        parsers[command].add_argument("--env", required=True, choices=ENVIRONMENTS)
    for command in (import_contract, promote):
        parsers[command].add_argument(
            "--rule-table", required=True, help="the catalog table to merge into"
        )

    parsers[test_rules].add_argument(
        "test_file", help="a YAML or JSON file with rule_sets, baseline and faults"
    )
    parsers[test_rules].add_argument(
        "--input", required=True, help="the table or path to take clean rows from"
    )
    parsers[test_rules].add_argument("--format", default="parquet")
    parsers[import_contract].add_argument("contract_file")
    parsers[import_contract].add_argument(
        "--dataset", help="which of the contract's datasets, if it has several"
    )
    parsers[import_contract].add_argument(
        "--criticality", choices=CRITICALITIES, default=ERROR
    )
    parsers[decide].add_argument("decision", choices=_REVIEW_ACTIONS)
    parsers[decide].add_argument("rule_names", nargs="+")
    parsers[promote].add_argument(
        "--report", help="a table or folder to append each rule's outcome to"
    )
