"""Score a stream with a registered anomaly model, and route anomalous rows to a separate sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from assayer.profiling.anomaly import (
    ANOMALY_THRESHOLD,
    AnomalyModel,
    ModelRegistry,
    split_anomalies,
)
from assayer.sources.config import OutputConfig
from assayer.streaming.sinks import (
    get_or_create_stream_setting,
    validate_streaming_sinks,
    start_sink,
)


def get_pinned_model(
    registry: ModelRegistry, name: str, sink: OutputConfig
) -> AnomalyModel:
    """Load the model version pinned when the sink's stream first started.

    Pinning prevents retraining from changing a resumed stream's scores. A new checkpoint uses the latest version.
    """
    version = get_or_create_stream_setting(
        registry.spark, sink, "model_version", lambda: registry.load(name).version
    )
    return registry.load(name, version)


def start_anomaly_routing(
    scored_df: DataFrame,
    normal_sink: OutputConfig,
    anomalous_sink: OutputConfig,
    unscored_sink: OutputConfig,
    threshold: float = ANOMALY_THRESHOLD,
) -> list[StreamingQuery]:
    """Split a scored stream with `split_anomalies`, and append normal, anomalous and unscored rows to separate sinks."""
    sinks = (normal_sink, anomalous_sink, unscored_sink)
    validate_streaming_sinks(*sinks)
    return [
        start_sink(df, sink)
        for df, sink in zip(split_anomalies(scored_df, threshold), sinks)
    ]
