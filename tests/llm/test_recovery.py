"""Check that corpus jobs return the same rows after losing shuffle output, as happens on executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from assayer.llm import jobs
from tests.llm.corpus import NO_COALESCE_CONF
from tests.support import assert_same_rows, settings

JOBS = [
    jobs.exact_duplicates,
    jobs.near_duplicates,
    jobs.source_mixture,
    jobs.page_archive,
    jobs.repeated_substrings,
    jobs.balanced_shards,
    jobs.document_languages,
    jobs.stored_tokens,
    corpus_pipeline.run,
]
# Use more tasks than cores so that some of a stage's tasks finish before the shuffle loss and others start after it.
MANY_PARTITIONS_CONF = {**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": 24}


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[set[int]]:
    """Drop all shuffle output once per Spark job, partway through a stage. Yield the set of retried stage IDs."""
    tracker = spark.sparkContext.statusTracker()
    spark_env = spark.sparkContext._jsc.sc().env()
    host = spark_env.blockManager().blockManagerId().host()
    stop_event = Event()
    affected_job_ids = set()
    retried_stage_ids = set()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.002):
            for stage in filter(
                None, map(tracker.getStageInfo, tracker.getActiveStageIds())
            ):
                if stage.currentAttemptId:
                    retried_stage_ids.add(stage.stageId)
                active_job_ids = set(tracker.getActiveJobsIds())
                if (
                    0 < stage.numCompletedTasks < stage.numTasks
                    and not active_job_ids <= affected_job_ids
                ):
                    affected_job_ids.update(active_job_ids)
                    spark_env.mapOutputTracker().removeOutputsOnHost(host)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield retried_stage_ids
        finally:
            stop_event.set()
            future.result()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_returns_same_rows_after_shuffle_loss(spark, corpus_dir, job):
    expected = job(spark, corpus_dir).collect()
    with settings(spark, MANY_PARTITIONS_CONF), losing_shuffle_output(
        spark
    ) as retried_stage_ids:
        actual = job(spark, corpus_dir).collect()
    assert_same_rows(actual, expected)
    assert retried_stage_ids
