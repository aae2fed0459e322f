"""Strict parsing of the top-level members of a JSON object stored as a string.

``from_json`` ignores trailing content after the first value and can't distinguish ``12`` from ``"12"``.
Two preprocessing steps address both limitations without a Python UDF:

* Insert a space after every double quote. This doesn't affect validity, but keys and string values
  now start with a space, which distinguishes them from all other values.
* Wrap the input in an array, followed by a marker object. The marker is the second element only if
  the input was exactly one value. Its key has no leading space, so input keys can't collide with it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, from_json, get, lit, replace, substr, when
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from assayer.functions.columns import evaluate_once, named
from assayer.functions.formats import is_full_match

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_MARKER = "end"


def with_json_members(
    df: DataFrame, output_column: str, text: Column, keys: Iterable[str]
) -> DataFrame:
    """Parse the members in ``keys`` into ``output_column``, which is null unless the input is exactly one JSON object.

    Read the column with `has_member`, `get_integer_member` and `get_string_member`. Keys are
    case-sensitive, and duplicate keys resolve to the last value.
    """
    schema = StructType(
        [StructField(_to_field_name(key), StringType()) for key in keys]
    ).add(_END_MARKER, IntegerType())
    padded_json = replace(text, lit('"'), lit('" '))
    wrapped_json = concat(lit("["), padded_json, lit(f',{{"{_END_MARKER}":1}}]'))
    parsed_df = df.withColumn(
        output_column,
        evaluate_once(from_json(wrapped_json, ArrayType(schema), _STRICT_JSON_OPTIONS)),
    )
    members = get(named(output_column), 0)
    marker = get(named(output_column), 1)
    return parsed_df.withColumn(
        output_column, when(marker[_END_MARKER].isNotNull(), members)
    )


def has_member(members: Column, key: str) -> Column:
    """Check whether the key is present with a value other than JSON null."""
    return members[_to_field_name(key)].isNotNull()


def get_integer_member(members: Column, key: str) -> Column:
    """Return the member as a bigint if it is an in-range number with no fraction or exponent, otherwise null."""
    token = members[_to_field_name(key)]
    return when(is_full_match(token, "-?[0-9]+"), token.try_cast("bigint"))


def get_string_member(members: Column, key: str) -> Column:
    """Return the member's value if it is a JSON string, otherwise null."""
    token = members[_to_field_name(key)]
    return when(
        token.startswith(" "), replace(substr(token, lit(2)), lit('" '), lit('"'))
    )


def _to_field_name(key: str) -> str:
    return " " + key.replace('"', '" ')
