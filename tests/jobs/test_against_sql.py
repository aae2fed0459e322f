"""Check that each job with reference SQL returns the same rows as that query, including on edge-case data."""

from __future__ import annotations

import pytest

from assayer.jobs.index import discover_jobs, get_reference_sql
from tests.conftest import SCALES
from tests.support import assert_matches_sql, settings

JOBS_WITH_REFERENCE_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}
# Together, these jobs cover all of the library's large-data code paths.
SCALING_JOBS = [
    "compare_datasets",
    "composite_foreign_key_check",
    "latency_percentile_check",
    "lineitem_full_audit",
    "pii_known_names",
    "rule_version_periods",
    "schema_drift_history",
]
REFRESHING_JOBS = [
    "bills_layered_tables",
    "failure_rate_series",
    "quarantine_recheck",
    "stream_bills_split",
]


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(spark, odd_dir, odd_db, name):
    job = JOBS_WITH_REFERENCE_SQL[name]
    assert_matches_sql(job(spark, odd_dir), odd_db, get_reference_sql(job))


@pytest.mark.parametrize("name", SCALING_JOBS)
def test_job_matches_reference_sql_on_large_data_path(spark, odd_dir, odd_db, name):
    job = JOBS_WITH_REFERENCE_SQL[name]
    with settings(spark, SCALES["shuffled"]):
        assert_matches_sql(job(spark, odd_dir), odd_db, get_reference_sql(job))
