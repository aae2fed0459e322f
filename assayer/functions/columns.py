"""Column helpers shared by checks and operators."""

from __future__ import annotations

import math
import operator
import re
import uuid
from collections.abc import Callable, Iterable
from datetime import date, datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    explode,
    expr,
    lit,
    nullif,
    typeof,
    when,
)

# A rule's target: a column name, a field path, a SQL expression or a Column.
ColumnOrName = str | Column

_SIMPLE_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def quote(name: str) -> str:
    """Return the top-level column ``name`` as a SQL identifier, backtick-quoted if needed."""
    return (
        name
        if _SIMPLE_IDENTIFIER.fullmatch(name)
        else "`" + name.replace("`", "``") + "`"
    )


def named(name: str) -> Column:
    """Return the top-level column ``name``, without treating dots as nested field access."""
    return col(quote(name))


def to_column(target: ColumnOrName) -> Column:
    """Convert a rule's target to a Column, parsing strings as Spark SQL expressions."""
    if isinstance(target, Column):
        return target
    if isinstance(target, str):
        return expr(target)
    raise TypeError(f"expected a column name, SQL text or a Column, got {target!r}")


def label(target: Any) -> str:
    """Return a readable label for a target or limit, for use in messages and generated names."""
    if isinstance(target, Column):
        return repr(target).removeprefix("Column<'").removesuffix("'>")
    return str(target)


def slugify(*parts: ColumnOrName) -> str:
    """Join the parts into an identifier, such as ``inspection_grade_is_null``."""
    return "_".join(re.findall(r"[^\W_]+", " ".join(map(label, parts))))


def helper_name(purpose: str) -> str:
    """Generate a unique temporary name that won't collide with user columns or other helper columns."""
    return f"_{purpose}_{uuid.uuid4().hex[:12]}"


def literal(value: Any) -> Column:
    """Create a literal like ``lit``, but preserve dates and naive datetimes regardless of time zone."""
    if isinstance(value, datetime):
        return lit(value.isoformat()).cast(
            "timestamp" if value.tzinfo else "timestamp_ntz"
        )
    if isinstance(value, date):
        return lit(value.isoformat()).cast("date")
    return lit(value)


def sql_literal(value: Any) -> str:
    """Format None, a number, boolean, string, date or datetime as a Spark SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, float):
        return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, (bool, int, Decimal)):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null (Spark orders NaN above infinity)."""
    return when((number > float("-inf")) & (number < float("inf")), number)


def is_missing(value: Column) -> Column:
    """Check for null or an empty string. The type check is constant-folded, so numbers are never cast to string."""
    is_string = typeof(value).rlike("^(string|varchar|char|binary)")
    return value.isNull() | (is_string & (value.cast("string") == ""))


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false. Non-boolean expressions fail at analysis time."""
    return when(condition, True).otherwise(False)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; return false if there are none."""
    return _combine_balanced(list(conditions) or [lit(False)], operator.or_)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; return true if there are none."""
    return _combine_balanced(list(conditions) or [lit(True)], operator.and_)


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so it is evaluated once per row, however many filters use it.

    Predicate pushdown inlines a regular column's expression into every filter on it, but doesn't inline generators.
    """
    return explode(array(value))


def array_join_or_null(strings: Column, separator: str = ",") -> Column:
    """Join an array of strings, returning null if the array is null or the result is empty."""
    return nullif(array_join(strings, separator), lit(""))


def _combine_balanced(
    conditions: list[Column], op: Callable[[Column, Column], Column]
) -> Column:
    """Combine conditions as a balanced tree so that large rule sets don't overflow the analyzer's stack."""
    if len(conditions) == 1:
        return conditions[0]
    middle = len(conditions) // 2
    return op(
        _combine_balanced(conditions[:middle], op),
        _combine_balanced(conditions[middle:], op),
    )
