"""Record run metrics for a checked stream with caller-managed sinks."""

from __future__ import annotations

import threading
from dataclasses import replace
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from assayer.functions.columns import helper_name
from assayer.monitoring.metrics import metric_columns, save_metrics
from assayer.plans.run import Run
from assayer.sources.config import RunConfig


class MetricsListener(StreamingQueryListener):
    """Appends each micro-batch's metrics to the metrics table. Works with any sink and needs no extra scan::

        with MetricsListener(spark, config, run) as listener:
            query = listener.observe(checked_df).writeStream.format("kafka").start()
            listener.await_metrics(query)

    Spark reports progress after committing a batch, so a crash in between loses that batch's metrics.
    To avoid this, use `check_and_save` with a ``metrics_config`` instead.
    """

    def __init__(self, spark: SparkSession, config: RunConfig, run: Run) -> None:
        config.require("metrics_config")
        self._session = spark
        self._config = config
        self._run = run
        self._name = helper_name("metrics")
        self._ended: dict[str, threading.Event] = {}
        self._errors: list[Exception] = []

    def __enter__(self) -> Self:
        self._session.streams.addListener(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._session.streams.removeListener(self)

    def observe(self, checked_df: DataFrame) -> DataFrame:
        """Attach observed metrics. Use the returned stream in exactly one query; later filters don't affect the metrics."""
        return checked_df.observe(
            self._name, *metric_columns(self._config.custom_metrics, self._run.columns)
        )

    def await_metrics(self, query: StreamingQuery, grace_seconds: float = 600) -> None:
        """Wait until the query terminates and its metrics are saved. Raises save errors that Spark would only log."""
        query.awaitTermination()
        if not self._end_of(query.runId).wait(grace_seconds):
            raise TimeoutError(f"the end of query {query.id} was not reported")
        if self._errors:
            raise ExceptionGroup("metrics could not be saved", self._errors)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """No-op: there are no metrics to record at query start."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if self._name not in progress.observedMetrics:
            return
        batch_run = replace(
            self._run,
            batch_no=progress.batchId,
            started_at=datetime.fromisoformat(progress.timestamp),
        )
        try:
            save_metrics(
                self._session,
                progress.observedMetrics[self._name].asDict(),
                batch_run,
                self._config,
            )
        except Exception as error:
            self._errors.append(error)
            raise

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        self._end_of(event.runId).set()

    def _end_of(self, query_run_id: object) -> threading.Event:
        return self._ended.setdefault(str(query_run_id), threading.Event())
