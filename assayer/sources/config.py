"""Configuration dataclasses for inputs, checks and outputs, loadable from YAML or JSON."""

from __future__ import annotations

import logging
import pkgutil
import posixpath
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from datetime import datetime
from string import Template
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from assayer.operators.sampling import DEFAULT_SEED
from assayer.plans.run import ResultColumns, Run
from assayer.runtime import DEFAULT_PARALLELISM
from assayer.sources.files import DOCUMENT_SUFFIXES, read_document

logger = logging.getLogger(__name__)

Section = TypeVar("Section")

SAVE_MODES = ("append", "overwrite", "error", "errorifexists", "ignore")
_PLAIN_FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet", "text", "xml")


class ConfigError(ValueError):
    """A setting is missing or invalid. Raised before anything is written."""


@dataclass(frozen=True)
class Dataset:
    """A data source or sink. A ``location`` containing a slash is a path; otherwise it is a table or view name."""

    location: str
    format: str = "parquet"
    options: Mapping[str, Any] = field(default_factory=dict)

    @property
    def is_table(self) -> bool:
        return "/" not in self.location

    @property
    def is_plain_files(self) -> bool:
        """False for table formats and other sources that manage their schema and may reject a user-specified one."""
        return self.format.lower() in _PLAIN_FILE_FORMATS


@dataclass(frozen=True)
class InputConfig(Dataset):
    """A batch or streaming input.

    Attributes:
        schema: the file schema as a DDL string; inferred if omitted.
        schema_location: a file that persists a stream's inferred schema, so a restart only scans
            new files. By default, `check_and_save` stores it next to the checkpoint.
        filter: a SQL condition; rows that do not match are neither checked nor saved.
        limit: the maximum number of rows to read, for previews.
    """

    is_streaming: bool = False
    schema: str | None = None
    schema_location: str | None = None
    filter: str | None = None
    limit: int | None = None


@dataclass(frozen=True)
class OutputConfig(Dataset):
    """A sink. A streaming one needs the option ``checkpointLocation``; ``mergeSchema`` lets a table gain columns.

    Attributes:
        rebalance: shuffle a batch into files of even size. Without it each input split writes a file
            of its own, however few of its rows the sink gets. By default only a quarantine is rebalanced,
            and not an unpartitioned one that gets a tenth or more of rows that were shuffled for both sinks.
    """

    mode: str = "append"
    partition_by: Sequence[str] = ()
    rebalance: bool | None = None
    trigger: Mapping[str, Any] = field(default_factory=lambda: {"availableNow": True})

    def __post_init__(self) -> None:
        if self.mode not in SAVE_MODES:
            raise ConfigError(f"mode must be one of {SAVE_MODES}, got {self.mode!r}")


@dataclass(frozen=True)
class ProfilerConfig:
    """Sampling and rule suggestion settings for the profiler.

    Attributes:
        sample_fraction, limit: restrict the rows to profile; all rows are profiled by default. Rules
            inferred from a sample may reject rows outside it.
        sample_keys: columns to sample by, which makes the sample deterministic.
        sample_location: a table or directory that stores the sample, to trace a candidate rule back to its rows.
        sample_mode: ``overwrite`` replaces existing data at ``sample_location``; by default existing data is an error.
        max_missing_share: the maximum fraction of missing values for a column to be treated as required.
        range_types: the column kinds to suggest range rules for.
        sigmas: if set, numeric ranges are clamped to this many standard deviations from the mean.
        max_allowed_values: the maximum distinct count for a string column to get an allowed-values rule.
        detect_primary_keys: also scan all rows for a primary key and suggest a uniqueness rule for it.
    """

    sample_fraction: float | None = None
    limit: int | None = None
    sample_keys: Sequence[str] = ()
    sample_seed: int = DEFAULT_SEED
    sample_location: str | None = None
    sample_mode: str = "error"
    exclude_columns: Sequence[str] = ()
    summary_stats_file: str | None = None
    max_missing_share: float = 0.01
    empty_is_missing: bool = True
    range_types: Sequence[str] = ("integer", "floating", "decimal", "date", "timestamp")
    sigmas: float | None = None
    max_allowed_values: int = 10
    detect_primary_keys: bool = False
    criticality: str = "error"

    def __post_init__(self) -> None:
        if self.sample_mode not in ("error", "overwrite"):
            raise ConfigError(
                f"sample_mode must be 'error' or 'overwrite', got {self.sample_mode!r}"
            )


@dataclass(frozen=True)
class RunConfig:
    """Run settings for one table. Without ``quarantine_config``, all rows go to the output with their issues.

    Attributes:
        name: the run name, which also identifies the rule set in ``checks_location``.
        checks_location: a rule table, a YAML or JSON file, or a directory of ``NAME.yml`` files.
        reference_tables: inputs that rules refer to by name.
        custom_checks: user-defined checks, keyed by the name used in rules. In a configuration file,
            specify each as ``module:function``.
        custom_metrics: SQL aggregates over the checked rows, keyed by metric name.
        result_column_names: overrides for the ``errors`` and ``warnings`` column names.
        user_metadata: added to every issue and metric.
        strict_split: also exclude rows that only have warnings from the output.
        cache_checked: cache the checked rows between the output and quarantine writes. By default they
            are cached only if the checks shuffle them, since otherwise reading twice is cheaper. Enable it
            if custom SQL or code is time-dependent or non-deterministic, so both sinks see the same results.
        batch_wise: check a stream per micro-batch from its first run, so that metrics or cross-row
            rules can be added later.
        data_domain: the business domain that the table's scores roll up to.
    """

    name: str = "default"
    input_config: InputConfig | None = None
    output_config: OutputConfig | None = None
    quarantine_config: OutputConfig | None = None
    metrics_config: OutputConfig | None = None
    checks_location: str | None = None
    profiler_config: ProfilerConfig = ProfilerConfig()
    reference_tables: Mapping[str, InputConfig] = field(default_factory=dict)
    custom_checks: Mapping[str, Callable[..., Any]] = field(default_factory=dict)
    custom_metrics: Mapping[str, str] = field(default_factory=dict)
    result_column_names: Mapping[str, str] = field(default_factory=dict)
    user_metadata: Mapping[str, str] = field(default_factory=dict)
    strict_split: bool = False
    cache_checked: bool | None = None
    batch_wise: bool = False
    data_domain: str | None = None

    def new_run(self, as_of: datetime | None = None) -> Run:
        """Create a run with this configuration's name, result columns and metadata."""
        return Run(
            self.name,
            ResultColumns(**self.result_column_names),
            self.user_metadata,
            as_of,
        )

    def require(self, *settings: str) -> None:
        """Raise `ConfigError` if any of ``settings`` is missing or a configured dataset has no location."""
        missing = [name for name in settings if not getattr(self, name)]
        datasets = {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, Dataset)
        }
        missing += [
            f"{name}.location"
            for name, dataset in datasets.items()
            if not dataset.location
        ]
        if missing:
            raise ConfigError(
                f"run configuration '{self.name}' lacks {', '.join(missing)}"
            )


@dataclass(frozen=True)
class Settings:
    """The top-level settings of a configuration file."""

    run_configs: Sequence[RunConfig]
    profiler_max_parallelism: int = DEFAULT_PARALLELISM
    quality_checker_max_parallelism: int = DEFAULT_PARALLELISM

    def select(self, name: str | None = None) -> list[RunConfig]:
        """Return the run configurations matching ``name``, or all of them if it is None."""
        selected = [
            config for config in self.run_configs if name in (None, config.name)
        ]
        if not selected:
            raise ConfigError(
                f"there is no run configuration{f' named {name!r}' if name else ''}"
            )
        return selected


_RUN_SECTIONS = {
    "input_config": InputConfig,
    "output_config": OutputConfig,
    "quarantine_config": OutputConfig,
    "metrics_config": OutputConfig,
    "profiler_config": ProfilerConfig,
}


def load_settings(
    spark: SparkSession, location: str, variables: Mapping[str, str] | None = None
) -> Settings:
    """Load a configuration file, substituting ``${name}`` placeholders from ``variables``.

    Bare rule and statistics file names are resolved relative to the configuration file's directory.
    """
    content = substitute_variables(
        read_document(spark, location) or {}, variables or {}
    )
    run_configs = [
        _resolve_relative_paths(location, _build_run_config(entry))
        for entry in content.get("run_configs") or []
    ]
    return build_section(Settings, {**content, "run_configs": run_configs})


def substitute_variables(content: Any, variables: Mapping[str, str]) -> Any:
    """Recursively replace ``${name}`` placeholders in string values. Raise `ConfigError` for undefined variables."""
    if isinstance(content, Mapping):
        return {
            key: substitute_variables(value, variables)
            for key, value in content.items()
        }
    if isinstance(content, list):
        return [substitute_variables(value, variables) for value in content]
    if not isinstance(content, str) or "${" not in content:
        return content
    try:
        return Template(content).substitute(variables)
    except KeyError as error:
        raise ConfigError(f"no value was given for the variable {error}") from None


def build_section(section_cls: type[Section], values: Mapping[str, Any]) -> Section:
    """Build a dataclass from a config mapping. Unknown keys may belong to other tools, so are logged and ignored."""
    known_keys = {setting.name for setting in fields(section_cls)}
    for key in values.keys() - known_keys:
        logger.warning(
            "ignoring the unknown setting '%s' of %s", key, section_cls.__name__
        )
    try:
        return section_cls(
            **{key: value for key, value in values.items() if key in known_keys}
        )
    except TypeError as error:
        raise ConfigError(str(error)) from None


def _build_run_config(entry: Mapping[str, Any]) -> RunConfig:
    sections = {
        name: build_section(section_cls, entry[name])
        for name, section_cls in _RUN_SECTIONS.items()
        if entry.get(name)
    }
    references = {
        name: build_section(InputConfig, values)
        for name, values in entry.get("reference_tables", {}).items()
    }
    checks = {
        name: _import_custom_check(import_path)
        for name, import_path in entry.get("custom_checks", {}).items()
    }
    other_settings = {
        key: value for key, value in entry.items() if key not in _RUN_SECTIONS
    }
    return build_section(
        RunConfig,
        {
            **other_settings,
            **sections,
            "reference_tables": references,
            "custom_checks": checks,
        },
    )


def _import_custom_check(import_path: str) -> Callable[..., Any]:
    try:
        return pkgutil.resolve_name(import_path)
    except (ImportError, AttributeError, ValueError) as error:
        raise ConfigError(
            f"the custom check {import_path} can't be imported: {error}"
        ) from error


def _resolve_relative_paths(config_file: str, config: RunConfig) -> RunConfig:
    def resolve_path(location: str | None) -> str | None:
        is_bare_filename = (
            location and location.endswith(DOCUMENT_SUFFIXES) and "/" not in location
        )
        return (
            posixpath.join(posixpath.dirname(config_file), location)
            if is_bare_filename
            else location
        )

    profiler_config = replace(
        config.profiler_config,
        summary_stats_file=resolve_path(config.profiler_config.summary_stats_file),
    )
    return replace(
        config,
        checks_location=resolve_path(config.checks_location),
        profiler_config=profiler_config,
    )
