"""Data quality for Spark tables and streams: define and apply rules, quarantine invalid rows, track the results."""

from assayer import checks
from assayer.checks.base import make_condition, register_rule
from assayer.plans.annotation import apply_checks, apply_checks_and_split
from assayer.plans.declared import validate_checks
from assayer.plans.results import explode_issues, get_invalid, get_valid, split
from assayer.plans.rules import (
    ERROR,
    WARN,
    InvalidRuleError,
    Rule,
    for_each_column,
    rule,
)
from assayer.plans.run import ResultColumns, Run
from assayer.sources.config import (
    ConfigError,
    InputConfig,
    OutputConfig,
    ProfilerConfig,
    RunConfig,
)
from assayer.sources.rule_store import load_checks, save_checks
from assayer.workflows.checking import (
    check_and_save,
    check_tables,
    configs_for_patterns,
)
from assayer.workflows.saving import save_results

__all__ = [
    "ERROR",
    "WARN",
    "ConfigError",
    "InputConfig",
    "InvalidRuleError",
    "OutputConfig",
    "ProfilerConfig",
    "ResultColumns",
    "Rule",
    "Run",
    "RunConfig",
    "apply_checks",
    "apply_checks_and_split",
    "check_and_save",
    "check_tables",
    "checks",
    "configs_for_patterns",
    "explode_issues",
    "for_each_column",
    "get_invalid",
    "get_valid",
    "load_checks",
    "make_condition",
    "register_rule",
    "rule",
    "save_checks",
    "save_results",
    "split",
    "validate_checks",
]
