"""Parse unquoted CSV ingested as a table of raw lines: ``line_id``, ``file_name``, ``line_no``, ``line_text``.

Parsing raw lines preserves each record's lineage, so malformed lines can be quarantined and traced
instead of being dropped or padded with nulls. Fields are not trimmed, and empty fields become null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    min_by,
    nullif,
    posexplode,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from assayer.functions.columns import any_of, evaluate_once
from assayer.functions.formats import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    is_full_match,
    try_parse_string,
)

LINE_COLUMNS = ("line_id", "file_name", "line_no", "line_text")
HEADER_LINE = 1

LOADED = "loaded"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"

# Inferred types from the narrowest to the widest.
_TYPE_WIDENING_ORDER = ("bigint", "double", "string")


def parse_lines(
    lines_df: DataFrame, schema: str, *, allow_nan: bool = True
) -> DataFrame:
    """Parse each non-empty line after the header, adding a ``status`` and the columns of the DDL ``schema``.

    Malformed lines have status `FIELD_COUNT` or `BAD_VALUE`, and all their parsed values are null.
    """
    fields = StructType.fromDDL(schema).fields
    raw_values = [
        nullif(get("_fields", index), lit("")) for index in range(len(fields))
    ]
    parsed_values = [
        try_parse_string(raw, f.dataType, allow_nan=allow_nan).alias(f.name)
        for f, raw in zip(fields, raw_values)
    ]
    parsed_df = (
        lines_df.filter((col("line_no") > HEADER_LINE) & (col("line_text") != ""))
        .select(*LINE_COLUMNS, _fields().alias("_fields"))
        .withColumn("_record", evaluate_once(struct(*parsed_values)))
    )
    record = col("_record")
    has_parse_error = any_of(
        raw.isNotNull() & record[field.name].isNull()
        for field, raw in zip(fields, raw_values)
    )
    status = (
        when(size("_fields") != len(fields), FIELD_COUNT)
        .when(has_parse_error, BAD_VALUE)
        .otherwise(LOADED)
    )
    is_loaded = col("status") == LOADED
    return parsed_df.withColumn("status", status).select(
        *LINE_COLUMNS,
        "status",
        *(when(is_loaded, record[field.name]).alias(field.name) for field in fields),
    )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the ``line_id`` and typed values of each successfully parsed line."""
    return parsed_df.filter(col("status") == LOADED).drop(
        "file_name", "line_no", "line_text", "status"
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their source location, raw text and status."""
    return parsed_df.filter(col("status") != LOADED).select(*LINE_COLUMNS, "status")


def infer_schemas(lines_df: DataFrame) -> DataFrame:
    """Return one row per file and header field with its name, narrowest compatible type, and value and null counts.

    Lines whose field count differs from the header's are ignored. Lines are aggregated by field count
    before being joined to the headers, so the join cost does not depend on file size.
    """
    join_keys = ["file_name", "field_count", "field_index"]
    value = nullif(col("field"), lit(""))

    def explode_fields(df: DataFrame) -> DataFrame:
        split_df = df.select("file_name", _fields().alias("fields"))
        return split_df.select(
            "file_name", size("fields").alias("field_count"), "fields"
        ).select(
            "file_name",
            "field_count",
            posexplode("fields").alias("field_index", "field"),
        )

    type_rank = (
        when(is_full_match(value, INTEGER_PATTERN), 0)
        .when(is_full_match(value, f"{DECIMAL_PATTERN}|NaN"), 1)
        .when(value.isNotNull(), 2)
    )
    field_stats_df = (
        explode_fields(lines_df.filter(col("line_no") > HEADER_LINE))
        .groupBy(*join_keys)
        .agg(
            F.max(type_rank).alias("rung"),
            count(value).alias("values"),
            count_if(value.isNull()).alias("nulls"),
        )
    )
    headers_df = (
        lines_df.filter(col("line_no") == HEADER_LINE)
        .groupBy("file_name")
        .agg(min_by("line_text", "line_id").alias("line_text"))
    )
    return (
        explode_fields(headers_df)
        .join(field_stats_df, join_keys, "left")
        .select(
            "file_name",
            (col("field_index") + 1).alias("field_no"),
            value.alias("column_name"),
            coalesce(
                get(lit(list(_TYPE_WIDENING_ORDER)), "rung"),
                lit(_TYPE_WIDENING_ORDER[-1]),
            ).alias("inferred_type"),
            coalesce("values", lit(0)).alias("value_count"),
            coalesce("nulls", lit(0)).alias("null_count"),
        )
    )


def _fields() -> Column:
    return split("line_text", ",")
