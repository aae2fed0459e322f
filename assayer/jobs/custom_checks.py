"""Platform-specific custom checks, built on the same interface that is available to library users."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from assayer import make_condition, register_rule
from assayer.checks.base import Condition
from assayer.checks.sql import run_query
from assayer.functions.columns import helper_name
from assayer.operators.lookup import Lookup, join_lookup

DEFAULT_SENSOR_LIMIT = 100

DatasetCheck = tuple[Condition, Callable[..., DataFrame]]


def starts_with(column: str, prefix: str) -> Condition:
    """Fail values that don't start with ``prefix``. Not registered, so it must be passed in ``custom_checks``."""
    return make_condition(
        ~col(column).startswith(prefix),
        f"{column} lacks the prefix {prefix}",
        f"{column}_prefix",
    )


def has_no_capitals(column: str) -> Condition:
    """Fail values that contain an uppercase letter (A-Z). Not registered, so it must be listed in the run config."""
    return make_condition(
        col(column).rlike("[A-Z]"),
        f"{column} has a capital letter",
        f"{column}_not_lower_case",
    )


@register_rule("row")
def avoids_suffix(column: str, suffix: str) -> Condition:
    """Fail values that end with ``suffix``."""
    return make_condition(
        col(column).endswith(suffix),
        f"{column} has the suffix {suffix}",
        f"{column}_suffix",
    )


def with_sensor_limit(
    rows: DataFrame, register: DataFrame, default_limit: int = DEFAULT_SENSOR_LIMIT
) -> DataFrame:
    """Add ``effective_threshold``, the sensor's lowest threshold in the ``register`` lookup table.

    Null or missing thresholds fall back to ``default_limit``.
    """
    joined_df = join_lookup(
        rows, _get_min_thresholds(register, default_limit), ["sensor_id"]
    )
    return joined_df.fillna({"effective_threshold": default_limit})


@register_rule("dataset")
def sensor_within_limit(default_limit: int) -> DatasetCheck:
    """Fail all readings of a sensor whose maximum reading exceeds its limit in the ``sensor_specs`` reference table."""

    def find_sensors_over_limit(
        readings_df: DataFrame, register: DataFrame
    ) -> DataFrame:
        peaks_df = readings_df.groupBy("sensor_id").agg(
            F.max("reading_value").alias("peak")
        )
        joined_df = peaks_df.join(
            _get_min_thresholds(register, default_limit), "sensor_id", "left"
        )
        return joined_df.filter(
            col("peak") > coalesce("effective_threshold", lit(default_limit))
        )

    return _build_sensor_level_check(find_sensors_over_limit)


@register_rule("dataset")
def sensor_within_limit_sql(default_limit: int) -> DatasetCheck:
    """SQL implementation of `sensor_within_limit`."""
    query = f"""
        WITH peaks AS (SELECT sensor_id, max(reading_value) AS peak FROM {{{{ readings }}}} GROUP BY sensor_id),
        limits AS (
            SELECT sensor_id, min(coalesce(min_threshold, {default_limit:d})) AS lowest
            FROM {{{{ register }}}} GROUP BY sensor_id
        )
        SELECT sensor_id FROM peaks LEFT JOIN limits USING (sensor_id) WHERE peak > coalesce(lowest, {default_limit:d})
    """
    return _build_sensor_level_check(
        lambda readings_df, register: run_query(
            readings_df.sparkSession,
            query,
            {"readings": readings_df, "register": register},
        )
    )


@register_rule("dataset")
def not_before_parent(
    column: str, key: str, ref_df_name: str, ref_key: str, ref_column: str
) -> Condition:
    """Fail rows whose ``column`` is earlier than ``ref_column`` of their parent row; ``ref_key`` must be unique."""
    parent_time_col = helper_name("parent_time")

    def build_lookup(ref_dfs: Mapping[str, DataFrame]) -> Lookup:
        parent_df = ref_dfs[ref_df_name].select(
            ref_key, col(ref_column).alias(parent_time_col)
        )
        return Lookup(parent_df, {ref_key: col(key)}, null_matches=False)

    message = f"{column} is earlier than {ref_column} in {ref_df_name}"
    return Condition(
        col(column) < col(parent_time_col),
        message,
        f"{column}_before_{ref_column}",
        lookup=build_lookup,
    )


def _get_min_thresholds(register: DataFrame, default_limit: int) -> DataFrame:
    min_threshold = F.min(coalesce("min_threshold", lit(default_limit)))
    return register.groupBy("sensor_id").agg(min_threshold.alias("effective_threshold"))


def _build_sensor_level_check(
    find_failing_sensors: Callable[[DataFrame, DataFrame], DataFrame],
) -> DatasetCheck:
    exceeded_col = helper_name("exceeded")

    def prepare(
        rows: DataFrame,
        ref_dfs: Mapping[str, DataFrame],
        origin: DataFrame,
        scope: Column,
    ) -> DataFrame:
        failing_sensors_df = find_failing_sensors(
            origin.filter(scope), ref_dfs["sensor_specs"]
        )
        return join_lookup(
            rows,
            failing_sensors_df.select("sensor_id", lit(True).alias(exceeded_col)),
            ["sensor_id"],
            origin=origin,
        )

    return (
        make_condition(
            col(exceeded_col),
            "a reading of this sensor is above its limit",
            "sensor_above_limit",
        ),
        prepare,
    )
