"""Summary statistics for every column of a table.

Counts, moments and numeric min/max use fixed-width aggregation buffers, so they support whole-stage
codegen. Adding a sketch or a string min/max to the same aggregation would disable codegen and
roughly double the cost, so those are computed in a separate aggregation.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline_outer,
    lit,
    posexplode,
    substring,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from assayer.functions.columns import finite_or_null, named, quote, sql_literal
from assayer.operators.feeds import union_all
from assayer.operators.quantiles import exact_percentiles
from assayer.operators.sketches import (
    Sketch,
    distinct_sketch,
    get_sketch_quantile,
    quantile_sketch,
    aggregate_sketches,
    total,
)
from assayer.runtime import spread

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
NUMERIC_KINDS = ("integer", "floating", "decimal")
ORDERED_KINDS = (*NUMERIC_KINDS, "date", "timestamp", "text")
ALL_KINDS = (*ORDERED_KINDS, "nested", "other")

_KINDS = {
    "integer": IntegralType,
    "floating": (FloatType, DoubleType),
    "decimal": DecimalType,
    "date": DateType,
    "timestamp": (TimestampType, TimestampNTZType),
    "text": StringType,
    "nested": (ArrayType, MapType, StructType, VariantType),
}
_SECONDS_WIDTH = len("yyyy-MM-dd HH:mm:ss")
# A KLL sketch of this size is exact for columns with fewer values; larger ones have about 0.03% rank error.
_QUANTILE_SKETCH_SIZE = 10_000


def get_type_kind(data_type: DataType) -> str:
    """Return the kind of a Spark data type, one of `ALL_KINDS`."""
    return next(
        (kind for kind, types in _KINDS.items() if isinstance(data_type, types)),
        "other",
    )


def profile(
    df: DataFrame,
    *,
    extremes: Collection[str] = ORDERED_KINDS,
    distinct: Collection[str] = ALL_KINDS,
    quartiles: Collection[str] = NUMERIC_KINDS,
) -> DataFrame:
    """Return one row of statistics per column, using two scans and never shuffling a large table's rows.

    The result always includes ``row_count``, ``null_count`` and ``empty_count``, plus ``finite_count``,
    ``mean`` and ``stddev`` over the finite values of numeric columns. The other statistics are more
    expensive, so each argument lists the column kinds to compute them for.

    Args:
        extremes: ``min_value`` and ``max_value`` for finite numbers, ``min_text`` and ``max_text`` for
            strings, dates and timestamps (truncated to seconds), and ``lowest`` and ``highest`` as
            lossless strings for all of these.
        distinct: approximate ``distinct_count``, accurate to about 2%.
        quartiles: approximate `QUARTILES`, each an actual column value within 0.1% of the true rank.
    """
    sketches = {"rows": total()}

    def register_sketch(enabled: bool, sketch: Sketch, data_type: str) -> str:
        name = f"sketch_{len(sketches)}"
        if enabled:
            sketches[name] = sketch
        return _aggregate_or_null_sql(enabled, name, data_type)

    def build_stats_sql(column: str, kind: str) -> dict[str, str]:
        needs_text_range = kind == "text" and kind in extremes
        hll_sketch = distinct_sketch(
            f"IF({column} IS NULL, NULL, xxhash64({_to_comparable_sql(column, kind)}))"
        )
        kll_sketch = quantile_sketch(
            _finite_or_null_sql(column, kind), _QUANTILE_SKETCH_SIZE
        )
        return {
            "first_text": register_sketch(
                needs_text_range, Sketch(f"min({column})", "min({})"), "string"
            ),
            "last_text": register_sketch(
                needs_text_range, Sketch(f"max({column})", "max({})"), "string"
            ),
            "distinct_count": f"hll_sketch_estimate({register_sketch(kind in distinct, hll_sketch, 'binary')})",
            "quantiles": register_sketch(kind in quartiles, kll_sketch, "binary"),
        }

    column_stats = _build_column_stats_array(df, build_stats_sql)
    sketch_stats_df = aggregate_sketches(
        spread(df) if quartiles else df, [], sketches
    ).select(inline_outer(column_stats))
    approx_quartiles = {
        name: get_sketch_quantile("quantiles", probability)
        for name, probability in QUARTILES.items()
    }
    return (
        _with_basic_stats(df, extremes, sketch_stats_df)
        .withColumns(approx_quartiles)
        .drop("quantiles")
    )


def exact_profile(
    df: DataFrame, *, quartiles: Collection[str] = NUMERIC_KINDS
) -> DataFrame:
    """Compute a `profile` with exact distinct counts and interpolated quartiles. This shuffles the distinct values."""
    stats_df = _with_basic_stats(df, ORDERED_KINDS, _describe_distinct(df)).fillna(
        {"distinct_count": 0}
    )
    numeric_columns = {
        column_no: finite_or_null(named(field.name).cast("double"))
        for column_no, field in enumerate(df.schema, 1)
        if get_type_kind(field.dataType) in quartiles
    }
    if not numeric_columns:
        return stats_df.withColumns(dict.fromkeys(QUARTILES, lit(None).cast("double")))
    quartiles_df = exact_percentiles(
        _unpivot_columns(df, numeric_columns), col("value"), QUARTILES, ["column_no"]
    )
    return stats_df.join(quartiles_df, "column_no", "left")


def collect_distinct_values(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Collect the sorted distinct non-null values of string columns known to have low cardinality."""
    values_by_column = defaultdict(list)
    if columns:
        for index, value in (
            _unpivot_columns(df, dict(enumerate(map(named, columns))))
            .dropna()
            .distinct()
            .collect()
        ):
            values_by_column[columns[index]].append(value)
    return {name: sorted(values) for name, values in values_by_column.items()}


def _with_basic_stats(
    df: DataFrame, extremes: Collection[str], extra_stats_df: DataFrame
) -> DataFrame:
    """Join the fixed-width statistics to ``extra_stats_df``, which must include ``first_text`` and ``last_text``."""
    fields = {quote(field.name): field for field in df.schema}

    def build_stats_sql(column: str, kind: str) -> dict[str, str]:
        value = _finite_or_null_sql(column, kind)
        is_numeric = kind in NUMERIC_KINDS
        needs_range = kind in extremes and kind != "text"
        return {
            "column_name": sql_literal(fields[column].name),
            "data_type": sql_literal(fields[column].dataType.simpleString()),
            "kind": sql_literal(kind),
            "row_count": "count(*)",
            "null_count": f"count(*) - count({column})",
            "empty_count": f"count_if({column} = '')" if kind == "text" else "0L",
            "finite_count": _aggregate_or_null_sql(
                is_numeric, f"count({value})", "bigint"
            ),
            "mean": _aggregate_or_null_sql(
                is_numeric, f"avg(double({value}))", "double"
            ),
            "stddev": _aggregate_or_null_sql(
                is_numeric, f"stddev(double({value}))", "double"
            ),
            "lowest": _aggregate_or_null_sql(needs_range, f"min({value})", "string"),
            "highest": _aggregate_or_null_sql(needs_range, f"max({value})", "string"),
        }

    kind, derived_columns = col("kind"), {}
    for prefix, name, text_column in (
        ("min", "lowest", "first_text"),
        ("max", "highest", "last_text"),
    ):
        derived_columns[name] = bound = coalesce(name, text_column)
        truncated_timestamp = substring(bound, 1, _SECONDS_WIDTH)
        derived_columns[f"{prefix}_value"] = when(
            kind.isin(*NUMERIC_KINDS), bound.cast("double")
        )
        derived_columns[f"{prefix}_text"] = when(
            kind == "timestamp", truncated_timestamp
        ).when(kind.isin("text", "date"), bound)
    basic_stats_df = df.agg(
        _build_column_stats_array(df, build_stats_sql).alias("columns")
    ).select(inline_outer("columns"))
    joined_df = basic_stats_df.join(extra_stats_df, "column_no", "left")
    return joined_df.withColumns(derived_columns).drop("first_text", "last_text")


def _build_column_stats_array(
    df: DataFrame, build_stats_sql: Callable[[str, str], Mapping[str, str]]
) -> Column:
    """Build an array of each column's ``column_no`` and statistics. Uses SQL to keep planning fast on wide tables."""
    structs = []
    for column_no, field in enumerate(df.schema, 1):
        statistics = {
            "column_no": column_no,
            **build_stats_sql(quote(field.name), get_type_kind(field.dataType)),
        }
        structs.append(
            f"struct({', '.join(f'{sql} AS {name}' for name, sql in statistics.items())})"
        )
    return expr(f"array({', '.join(structs)})")


def _describe_distinct(df: DataFrame) -> DataFrame:
    """Compute the exact ``distinct_count`` and string min/max (cheaper after deduplication) per ``column_no``.

    Columns of the same type are unpivoted and counted together, so each shuffled row holds a single value.
    A single query with one distinct count per column would make every shuffled row as wide as the table.
    """
    columns_by_type = defaultdict(dict)
    for column_no, field in enumerate(df.schema, 1):
        columns_by_type[field.dataType][column_no] = expr(
            _to_comparable_sql(quote(field.name), get_type_kind(field.dataType))
        )

    def compute_stats_for_type(data_type: DataType) -> DataFrame:
        min_text, max_text = (
            (F.min("value"), F.max("value"))
            if get_type_kind(data_type) == "text"
            else (lit(None), lit(None))
        )
        grouped = (
            _unpivot_columns(df, columns_by_type[data_type])
            .distinct()
            .groupBy("column_no")
        )
        return grouped.agg(
            count("value").alias("distinct_count"),
            min_text.alias("first_text"),
            max_text.alias("last_text"),
        )

    return union_all(map(compute_stats_for_type, columns_by_type))


def _unpivot_columns(df: DataFrame, columns: Mapping[int, Column]) -> DataFrame:
    """Unpivot expressions of the same type, keyed by column number, into ``column_no`` and ``value``."""
    exploded_df = df.select(
        posexplode(array(*columns.values())).alias("index", "value")
    )
    return exploded_df.select(
        lit(list(columns))[col("index")].alias("column_no"), "value"
    )


def _aggregate_or_null_sql(enabled: bool, aggregate: str, data_type: str) -> str:
    return f"CAST({aggregate if enabled else 'NULL'} AS {data_type})"


def _finite_or_null_sql(column: str, kind: str) -> str:
    return (
        f"IF(abs({column}) < double('inf'), double({column}), NULL)"
        if kind == "floating"
        else column
    )


def _to_comparable_sql(column: str, kind: str) -> str:
    """Return SQL that serializes nested values to JSON, since Spark cannot hash or compare maps and variants."""
    return f"to_json({column})" if kind == "nested" else column
