"""Check interface and registry.

A check is a function that returns a `Condition`. A check that needs other rows or other tables
may return ``(condition, prepare)`` instead, where ``prepare`` adds the helper columns that the
condition reads. It receives the DataFrame as its first argument; these optional arguments are injected by name:

``spark``
    the SparkSession
``ref_dfs``
    the run's reference DataFrames, keyed by name
``origin``, ``scope``
    the input before any rules were applied, and the rule's filter predicate. Aggregating
    ``origin`` avoids recomputing the joins of earlier rules. A function that doesn't declare
    ``scope`` receives only the rows that match the filter.

A check that just needs values by key should set `Condition.lookup` instead, so that it can share
its join with other rules on the same join key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from assayer.functions.columns import ColumnOrName
from assayer.operators.aggregates import GroupAggregate
from assayer.operators.lookup import Lookup

CHECK_KINDS = ("row", "dataset")


@dataclass(frozen=True, eq=False)
class Condition:
    """A check's failure predicate and message. A row passes if ``failed`` is false or null.

    Attributes:
        name: the default rule name, used if the rule doesn't set one.
        aggregates: per-group values that ``failed`` reads; rules with the same grouping keys share one aggregation.
        lookup: builds a `Lookup` whose values ``failed`` reads. Its arguments are injected by name.
        prepare: adds any other helper columns, as described in the module docstring.
        reported: metrics to include in the output, keyed by column name.
        needs_other_rows: whether the check aggregates the input; streams are aggregated per micro-batch.
        adds_rows: whether ``prepare`` appends rows that are missing from the input.
    """

    failed: Column
    message: str | Column
    name: str
    aggregates: Sequence[GroupAggregate] = ()
    prepare: Callable[..., DataFrame] | None = None
    reported: Mapping[str, Column] = field(default_factory=dict)
    needs_other_rows: bool = False
    adds_rows: bool = False
    lookup: Callable[..., Lookup] | None = None

    @property
    def is_row_rule(self) -> bool:
        """Whether ``failed`` depends only on the current row's columns."""
        return not (
            self.aggregates or self.lookup or self.prepare or self.needs_other_rows
        )

    @property
    def limits_whole_table(self) -> bool:
        """Whether ``failed`` depends only on one table-level statistic, so it can be evaluated on empty input."""
        return (
            len(self.aggregates) == 1
            and self.aggregates[0].statistic
            and not self.aggregates[0].group_by
        )


Check = Callable[..., Condition | tuple[Condition, Callable[..., DataFrame]]]

_check_registry: dict[str, Check] = {}


def make_condition(condition: Column, message: str | Column, alias: str) -> Condition:
    """Build a `Condition` for a custom check: rows where ``condition`` is true fail with ``message``."""
    return Condition(condition, message, alias)


def register_rule(kind: str) -> Callable[[Check], Check]:
    """Return a decorator that registers a ``row`` or ``dataset`` check by function name for declarative rules."""
    if kind not in CHECK_KINDS:
        raise ValueError(f"a check's kind is one of {CHECK_KINDS}, got {kind!r}")

    def register(check: Check) -> Check:
        _check_registry[check.__name__] = check
        return check

    return register


def find_check(
    name: str, custom_checks: Mapping[str, Check] | None = None
) -> Check | None:
    """Look up a check by name in ``custom_checks``, falling back to the registry."""
    check = (custom_checks or {}).get(name)
    return check if callable(check) else _check_registry.get(name)


def validate_column_list(
    columns: Sequence[ColumnOrName], arg_name: str, *, may_be_empty: bool = False
) -> list[ColumnOrName]:
    """Validate that an argument is a list of columns; a bare string would be iterated character by character."""
    if not isinstance(columns, (list, tuple)) or not (columns or may_be_empty):
        raise ValueError(f"{arg_name} must be a list of columns, got {columns!r}")
    return list(columns)


@dataclass(frozen=True)
class ReferenceData:
    """The source of a check's reference data: a DataFrame passed to the run, or a table."""

    ref_df_name: str | None = None
    ref_table: str | None = None

    def __post_init__(self) -> None:
        if (self.ref_df_name is None) == (self.ref_table is None):
            raise ValueError("give exactly one of ref_df_name and ref_table")

    def load(self, spark: SparkSession, ref_dfs: Mapping[str, DataFrame]) -> DataFrame:
        if self.ref_table is not None:
            return spark.table(self.ref_table)
        if self.ref_df_name not in ref_dfs:
            raise ValueError(
                f"reference data {self.ref_df_name!r} was not passed; there is {sorted(ref_dfs)}"
            )
        return ref_dfs[self.ref_df_name]


def pair_key_columns(
    columns: Sequence[ColumnOrName], ref_columns: Sequence[ColumnOrName]
) -> list[tuple[ColumnOrName, ColumnOrName]]:
    """Pair source and reference key columns by position."""
    columns = validate_column_list(columns, "columns")
    ref_columns = validate_column_list(ref_columns, "ref_columns")
    if len(columns) != len(ref_columns):
        raise ValueError(
            f"{len(columns)} columns can't be paired with {len(ref_columns)} ref_columns"
        )
    return list(zip(columns, ref_columns))
