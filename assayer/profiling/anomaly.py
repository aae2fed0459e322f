"""Unsupervised anomaly detection with explainable scores and a table-backed model registry.

Each feature is centred on its median and scaled using its inner quantiles, which makes the model
robust to outliers. A row's distance d is the largest absolute robust z-score across its features,
and its score is d / (d + 3.5), so the conventional cutoff of 3.5 robust standard deviations maps
to a score of 0.5. Training takes a single pass using mergeable sketches. Scoring uses only
column arithmetic and works on both batch and streaming DataFrames.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    desc,
    expr,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    transform,
    when,
)

from assayer.functions.columns import (
    all_of,
    evaluate_once,
    finite_or_null,
    helper_name,
    named,
)
from assayer.operators.lookup import join_lookup
from assayer.operators.sketches import (
    get_sketch_quantile,
    quantile_sketch,
    aggregate_sketches,
    total,
)
from assayer.profiling.summary import NUMERIC_KINDS, get_type_kind, profile
from assayer.sources.config import OutputConfig
from assayer.sources.readers import dataset_exists, read_stored
from assayer.sources.writers import write

SCORE = "anomaly_score"
FLAG_THRESHOLD = 0.5
ANOMALY_THRESHOLD = 0.6

_HALF_SCORE_DISTANCE = 3.5
_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
_SKETCH_SIZE = 3000
# Distance between quantiles p and 1 - p of a normal distribution, in standard deviations.
_NORMAL_RANGES = {0.25: 1.349, 0.05: 3.290, 0.01: 4.653}
_MAX_TAIL_WIDENING = 4
_MIN_RELATIVE_SCALE = 1e-9
_MAX_DISTANCE = 1e100
_IDENTIFIER_NAME = re.compile(r"(^|_)(id|code|no)$|key$", re.IGNORECASE)
_IDENTIFIER_DISTINCT_RATIO = 0.9

_REGISTRY_SCHEMA = (
    "model_name string, version int, trained_at timestamp, columns array<string>, segment_by array<string>, "
    "segment array<string>, training_rows bigint, centers array<double>, scales array<double>"
)


@dataclass(frozen=True, eq=False)
class AnomalyModel:
    """Fitted ``parameters``, one row per segment with ``segment``, ``training_rows``, ``centers`` and ``scales``."""

    columns: Sequence[str]
    segment_by: Sequence[str]
    parameters: DataFrame
    version: int | None = None

    def score(
        self, df: DataFrame, *, explain: bool = False, allow_gaps: bool = False
    ) -> DataFrame:
        """Add a `SCORE` column from 0 to 1, or null if a feature is null or non-finite or the segment has no model.

        With ``allow_gaps``, null and non-finite features are ignored instead. ``explain`` adds ``severity``
        and ``contributions``, a map from each feature to its fraction of the row's sum of squared distances.
        """
        scored_df, centers, scales, temp_columns = self._with_parameters(df)
        distance_columns = {name: helper_name("distance") for name in self.columns}
        scored_df = scored_df.withColumns(
            {
                column: _standardized_distance(
                    named(name), get(centers, index), get(scales, index), allow_gaps
                )
                for index, (name, column) in enumerate(distance_columns.items())
            }
        )
        distance = greatest(lit(0.0), *distance_columns.values())
        is_scorable = centers.isNotNull() & all_of(
            col(column).isNotNull() for column in distance_columns.values()
        )
        scored_df = scored_df.withColumn(
            SCORE, when(is_scorable, distance / (distance + _HALF_SCORE_DISTANCE))
        )
        if explain:
            scored_df = _with_contributions(
                scored_df.withColumn("severity", _severity(col(SCORE))),
                distance_columns,
            )
        return scored_df.drop(*temp_columns, *distance_columns.values())

    def _with_parameters(
        self, df: DataFrame
    ) -> tuple[DataFrame, Column, Column, list[str]]:
        """Return the DataFrame, its centre and scale expressions, and the names of any temporary columns added."""
        if not self.segment_by:
            fitted_parameters = self.parameters.select("centers", "scales").first() or (
                None,
                None,
            )
            centers, scales = (
                lit(values).cast("array<double>") for values in fitted_parameters
            )
            return df, centers, scales, []
        join_keys = {
            helper_name("segment"): named(name).cast("string")
            for name in self.segment_by
        }
        temp_columns = [helper_name("centers"), helper_name("scales")]
        lookup = self.parameters.select(
            *(col("segment")[index] for index in range(len(join_keys))),
            "centers",
            "scales",
        )
        return (
            join_lookup(df, lookup.toDF(*join_keys, *temp_columns), join_keys),
            col(temp_columns[0]),
            col(temp_columns[1]),
            temp_columns,
        )


def train(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    *,
    segment_by: Sequence[str] = (),
    min_rows: int = 1,
    allow_gaps: bool = False,
) -> AnomalyModel:
    """Fit a model for each segment with at least ``min_rows`` rows whose features are all finite.

    If ``columns`` is omitted, features are selected automatically. With ``allow_gaps``, every finite
    value is used, even if other features in the same row are null or non-finite.
    """
    columns = list(
        discover_features(df.drop(*segment_by)) if columns is None else columns
    )
    if not columns:
        raise ValueError("there is no numeric column to train on")
    values = [finite_or_null(named(name).cast("double")) for name in columns]
    if not allow_gaps:
        df = df.filter(all_of(value.isNotNull() for value in values))

    segments = {
        f"segment_{index}": named(name).cast("string")
        for index, name in enumerate(segment_by)
    }
    features = {f"feature_{index}": value for index, value in enumerate(values)}
    training_df = df.select(
        *(value.alias(name) for name, value in (segments | features).items())
    )
    sketches = {
        "training_rows": total(),
        **{name: quantile_sketch(name, _SKETCH_SIZE) for name in features},
    }
    quantiles = array(*(get_sketch_quantile(name, _QUANTILES) for name in features))
    segment_stats = aggregate_sketches(
        training_df, list(segments), sketches
    ).withColumn("quantiles", quantiles)
    parameters = segment_stats.filter(col("training_rows") >= min_rows).select(
        array(*segments).cast("array<string>").alias("segment"),
        "training_rows",
        transform("quantiles", _get_median).alias("centers"),
        transform("quantiles", _estimate_robust_scale).alias("scales"),
    )
    return AnomalyModel(columns, list(segment_by), parameters)


def discover_features(df: DataFrame) -> list[str]:
    """Return the numeric columns to use as features.

    Integer columns with ID-like names or nearly unique values are treated as identifiers and excluded.
    """
    kinds = {field.name: get_type_kind(field.dataType) for field in df.schema}
    integer_columns = [name for name, kind in kinds.items() if kind == "integer"]
    id_columns = {name for name in integer_columns if _IDENTIFIER_NAME.search(name)}
    if columns_to_profile := [
        name for name in integer_columns if name not in id_columns
    ]:
        statistics = profile(
            df.select(*map(named, columns_to_profile)), extremes=(), quartiles=()
        ).collect()
        id_columns |= {
            s.column_name
            for s in statistics
            if s.distinct_count > _IDENTIFIER_DISTINCT_RATIO * s.row_count
        }
    return [
        name
        for name, kind in kinds.items()
        if kind in NUMERIC_KINDS and name not in id_columns
    ]


def exceeds_threshold(threshold: float = ANOMALY_THRESHOLD) -> Column:
    """Check whether the anomaly score exceeds ``threshold``. Null scores evaluate to false."""
    return coalesce(col(SCORE) > threshold, lit(False))


class AnomalySplit(NamedTuple):
    """Three disjoint DataFrames that together contain every input row."""

    normal: DataFrame
    anomalous: DataFrame
    unscored: DataFrame


def split_anomalies(
    scored_df: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> AnomalySplit:
    """Split rows into normal (at or below ``threshold``), anomalous (above it) and unscored (null score)."""
    score = col(SCORE)
    return AnomalySplit(
        *map(scored_df.where, (score <= threshold, score > threshold, score.isNull()))
    )


class ModelRegistry:
    """Versioned model storage backed by a table or directory."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.table = OutputConfig(location, mode="append")

    def latest_version(self, name: str) -> int | None:
        """Return the latest version of a model, or None if it is not registered."""
        return (
            self._rows(name).agg(F.max("version")).first()[0]
            if dataset_exists(self.spark, self.table)
            else None
        )

    def register(self, name: str, model: AnomalyModel) -> int:
        """Store the model as the next version of ``name``, and return that version."""
        version = (self.latest_version(name) or 0) + 1
        # Add a header row with a null segment so the model is recorded even if no segment had enough data.
        model_df = model.parameters.unionByName(
            self.spark.range(1, numPartitions=1).drop("id"), allowMissingColumns=True
        )
        with_metadata = model_df.select(
            lit(name).alias("model_name"),
            lit(version).alias("version"),
            current_timestamp().alias("trained_at"),
            lit(list(model.columns)).alias("columns"),
            lit(list(model.segment_by)).cast("array<string>").alias("segment_by"),
            "*",
        )
        write(with_metadata, self.table)
        return version

    def load(self, name: str, version: int | None = None) -> AnomalyModel:
        """Load the given version of a model, defaulting to the latest."""
        model_df = (
            self._rows(name)
            if version is None
            else self._rows(name).filter(col("version") == version)
        )
        header = (
            model_df.filter(col("segment").isNull()).orderBy(desc("version")).first()
        )
        if header is None:
            description = (
                f"model {name!r}"
                if version is None
                else f"version {version} of model {name!r}"
            )
            raise LookupError(f"{self.table.location} has no {description}")
        segments_df = model_df.filter(
            (col("version") == header.version) & col("segment").isNotNull()
        )
        parameters = segments_df.select("segment", "training_rows", "centers", "scales")
        return AnomalyModel(
            header.columns, header.segment_by, parameters, header.version
        )

    def _rows(self, name: str) -> DataFrame:
        return read_stored(self.spark, self.table, _REGISTRY_SCHEMA).filter(
            col("model_name") == name
        )


def _get_median(quantiles: Column) -> Column:
    return get(quantiles, _QUANTILES.index(0.5))


def _estimate_robust_scale(quantiles: Column) -> Column:
    """Estimate the standard deviation from the interquartile range (IQR), with a capped increase for heavy tails.

    If the IQR is zero, fall back to the outermost quantiles. Constant features get a near-zero
    scale so that any deviation scores as an outlier.
    """

    def estimate_stddev(probability: float) -> Column:
        index = _QUANTILES.index(probability)
        return (
            get(quantiles, len(_QUANTILES) - 1 - index) - get(quantiles, index)
        ) / _NORMAL_RANGES[probability]

    iqr_scale, tail_scale, outer_tail_scale = map(estimate_stddev, _NORMAL_RANGES)
    return (
        when(
            iqr_scale > 0,
            greatest(iqr_scale, least(tail_scale, iqr_scale * _MAX_TAIL_WIDENING)),
        )
        .when(outer_tail_scale > 0, outer_tail_scale)
        .otherwise(
            greatest(F.abs(_get_median(quantiles)), lit(1.0)) * _MIN_RELATIVE_SCALE
        )
    )


def _standardized_distance(
    value: Column, center: Column, scale: Column, allow_gaps: bool
) -> Column:
    number = value.cast("double")
    abs_z_score = least(F.abs(number - center) / scale, lit(_MAX_DISTANCE))
    is_scorable = (F.abs(number) < float("inf")) & center.isNotNull()
    return when(is_scorable, abs_z_score).otherwise(0.0 if allow_gaps else None)


def _severity(score: Column) -> Column:
    return (
        when(score > ANOMALY_THRESHOLD, "high")
        .when(score > FLAG_THRESHOLD, "medium")
        .when(score >= 0, "low")
    )


def _with_contributions(df: DataFrame, distance_columns: dict[str, str]) -> DataFrame:
    total_column = helper_name("whole")
    squares = [f"{column} * {column}" for column in distance_columns.values()]
    contributions = array(
        *(
            expr(f"IF({total_column} > 0, {square} / {total_column}, 0D)")
            for square in squares
        )
    )
    with_total = df.withColumn(total_column, evaluate_once(expr(" + ".join(squares))))
    return with_total.withColumn(
        "contributions", map_from_arrays(lit(list(distance_columns)), contributions)
    ).drop(total_column)
