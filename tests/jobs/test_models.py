"""Check that model-based jobs detect clear anomalies and PII with few false positives."""

from __future__ import annotations

from collections import defaultdict
from statistics import mean

import numpy as np
import pytest

from assayer.jobs.anomalies import scoring
from assayer.jobs.common import read_table
from assayer.jobs.privacy.personal_data import (
    NOTE,
    pii_known_names,
    pii_named_entity_model,
)
from assayer.jobs.streams.trips import FARE_MODEL_NAME, stream_anomaly_scoring
from assayer.privacy.named_entities import EntityModel
from assayer.profiling.anomaly import AnomalySplit, ModelRegistry
from tests.brute_force import finite_values, exceeds_limit, is_finite
from tests.support import assert_same_rows, column, records, get_sample_dir


def percentiles(rows: list[dict], column: str, *percentages: int) -> np.ndarray:
    return np.percentile(finite_values(rows, column), percentages)


def assert_separates_anomalies(
    rows: list[dict], features: list[str], scores: list[float | None]
) -> None:
    """Assert that the anomaly rate is high for extreme outliers, near zero within the IQR, and low overall."""
    is_scorable = [all(is_finite(row[name]) for name in features) for row in rows]
    assert [score is not None for score in scores] == is_scorable
    assert all(0 <= score <= 1 for score in scores if score is not None)

    scored = [
        {**row, "anomalous": score > 0.6}
        for row, score in zip(rows, scores)
        if score is not None
    ]
    cutoffs = {name: percentiles(scored, name, 25, 75, 99) for name in features}
    outliers = [
        row
        for row in scored
        if any(row[name] > 10 * cutoffs[name][2] for name in features)
    ]
    inliers = [
        row
        for row in scored
        if all(cutoffs[name][0] <= row[name] <= cutoffs[name][1] for name in features)
    ]
    assert mean(row["anomalous"] for row in outliers) >= 0.8
    assert mean(row["anomalous"] for row in inliers) <= 0.01
    assert mean(row["anomalous"] for row in scored) <= 0.15


@pytest.fixture(params=["awkward rows", "many rows"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "awkward rows" else get_sample_dir("sf0.01")


def test_orders_anomaly_split(spark, data_dir):
    orders = records(data_dir, "user_orders")
    rows = {
        row.record_id: row
        for row in scoring.orders_anomaly_split(spark, data_dir).collect()
    }

    assert_separates_anomalies(
        orders,
        ["total_amount", "item_count"],
        [rows[order["record_id"]].anomaly_score for order in orders],
    )
    for _, score, is_flagged, bucket in rows.values():
        assert is_flagged == exceeds_limit(score, 0.5)
        assert bucket == (
            "unscored" if score is None else "anomalous" if score > 0.6 else "normal"
        )


def test_segmented_anomaly_model(spark):
    data_dir = get_sample_dir("sf0.01")
    readings = records(data_dir, "sensor_readings")
    rows = scoring.segmented_anomaly_model(spark, data_dir).collect()
    rows_by_id = {row.measurement_id: row for row in rows}
    outlier_flags = []
    inlier_flags = []
    for sensor_type in {reading["sensor_type"] for reading in readings}:
        segment = [
            reading for reading in readings if reading["sensor_type"] == sensor_type
        ]
        q1, median, q3 = percentiles(segment, "reading_value", 25, 50, 75)
        for reading in segment:
            value, row = reading["reading_value"], rows_by_id[reading["measurement_id"]]
            assert (row.anomaly_score is not None) == is_finite(value)
            if is_finite(value) and abs(value - median) > 20 * (q3 - q1):
                outlier_flags.append(row.is_anomalous)
            elif is_finite(value) and q1 <= value <= q3:
                inlier_flags.append(row.is_anomalous)

    assert len(rows) == len(readings)
    assert mean(outlier_flags) >= 0.8
    assert mean(inlier_flags) <= 0.01
    assert mean(row.is_anomalous for row in rows) <= 0.15


def test_anomaly_contributions(spark):
    data_dir = get_sample_dir("sf0.01")
    trips = records(data_dir, "taxi_trips")
    contributions_by_trip = defaultdict(dict)
    scores = {}
    for trip_id, feature, score, severity, share in scoring.anomaly_contributions(
        spark, data_dir
    ).collect():
        contributions_by_trip[trip_id][feature] = share
        assert scores.setdefault(trip_id, score) == score
        assert severity == (
            "high" if score > 0.6 else "medium" if score > 0.5 else "low"
        )

    limits = {
        name: 10 * percentiles(trips, name, 99)[0]
        for name in ("trip_distance", "tip_amount", "total_amount")
    }
    p80_score = np.percentile(list(scores.values()), 80)
    above_p80 = []
    top_feature_matches = []
    for trip in trips:
        contributions = contributions_by_trip[trip["trip_id"]]
        assert contributions.keys() >= limits.keys() and "trip_id" not in contributions
        assert sum(contributions.values()) in (0, pytest.approx(1))
        assert all(
            share >= 0 if is_finite(trip[name]) else share == 0
            for name, share in contributions.items()
        )
        if outlier_features := [
            name
            for name, limit in limits.items()
            if is_finite(trip[name]) and trip[name] > limit
        ]:
            above_p80.append(bool(scores[trip["trip_id"]] > p80_score))
            top_feature_matches.append(
                max(contributions, key=contributions.get) in outlier_features
            )

    assert len(above_p80) >= 10
    assert mean(above_p80) >= 0.8
    assert mean(top_feature_matches) >= 0.7


def test_stream_anomaly_scoring(spark, data_dir, workspace):
    trips = records(data_dir, "taxi_trips")
    rows = (
        stream_anomaly_scoring(spark, data_dir, workspace)
        .select("trip_id", "anomaly_score")
        .collect()
    )
    scores = dict(rows)

    assert_separates_anomalies(
        trips,
        ["trip_distance", "total_amount"],
        [scores[trip["trip_id"]] for trip in trips],
    )
    model = ModelRegistry(spark, workspace.path("anomaly_models")).load(FARE_MODEL_NAME)
    batch_scores_df = model.score(read_table(spark, data_dir, "taxi_trips")).select(
        "trip_id", "anomaly_score"
    )
    assert_same_rows(rows, batch_scores_df.collect())


def test_pii_named_entity_model_detects_known_names_in_unseen_notes(spark):
    model = EntityModel.train(
        read_table(spark, get_sample_dir("sf0.1"), "maintenance_records"), NOTE
    )
    data_dir = get_sample_dir("sf0.01")
    known_entities = pii_known_names(spark, data_dir).collect()
    rows = pii_named_entity_model(spark, data_dir, model=model).collect()

    for entity_type in ("PERSON", "LOCATION"):
        expected_ids = {
            row.maintenance_id
            for row in known_entities
            if row.entity_type == entity_type
        }
        detected_ids = {
            row.maintenance_id
            for row in rows
            if row[f"{entity_type.lower()}_confidence"] is not None
        }
        assert len(expected_ids & detected_ids) >= 0.8 * len(expected_ids)
    flagged_ids = {row.maintenance_id for row in rows if row.flagged}
    assert len(
        flagged_ids & {row.maintenance_id for row in known_entities}
    ) >= 0.7 * len(flagged_ids)


def test_orders_anomaly_split_writes_unscored_orders_separately(
    spark, odd_dir, workspace
):
    scoring.orders_anomaly_split(spark, odd_dir, workspace)
    normal, anomalous, unscored = (
        column(workspace.read(name), "anomaly_score") for name in AnomalySplit._fields
    )
    assert (
        None not in normal
        and max(normal) <= 0.6 < min(anomalous)
        and set(unscored) == {None}
    )
    assert len(normal + anomalous + unscored) == len(records(odd_dir, "user_orders"))
