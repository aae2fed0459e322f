"""Streaming jobs for restaurant bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from assayer import check_and_save
from assayer.jobs.common import (
    deploy_resource,
    load_packaged_rules,
    stored_rows,
    build_stream_config,
    build_stream_input,
)
from assayer.sources.config import load_settings
from assayer.sources.workspace import Workspace
from assayer.streaming.sinks import await_all
from assayer.streaming.uniqueness import start_deduplication


def stream_bills_split(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Stream all available bronze bills into the silver and quarantine tables, and return the rows of both."""
    config = build_stream_config(
        workspace or Workspace(spark),
        "bills",
        build_stream_input(data_dir, "dining_bills"),
    )
    saved = check_and_save(spark, config, load_packaged_rules("bills"))
    return stored_rows(saved).select("target", "bill_id", "errors", "warnings")


def check_landed_bills(landing_dir: str, workspace: Workspace) -> DataFrame:
    """Check new files in the landing directory, as configured in ``configs/landed_bills.yml``.

    Returns the current row and distinct bill counts for each catalog table, grouped by failed rules.
    """
    deploy_resource(workspace, "rules/bills.yml")
    variables = {
        "landing": landing_dir,
        "workspace": workspace.root,
        "schema": workspace.schema,
    }
    (config,) = load_settings(
        workspace.spark,
        deploy_resource(workspace, "configs/landed_bills.yml"),
        variables,
    ).select()
    return (
        stored_rows(check_and_save(workspace.spark, config))
        .groupBy("target", "errors", "warnings")
        .agg(
            count("*").alias("row_count"), count_distinct("bill_id").alias("bill_count")
        )
    )


def deduplicate_bill_stream(bills_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Deduplicate a stream by bill ID, quarantine the duplicates, and return each bill's row count in both tables."""
    query, saved = start_deduplication(
        bills_df, ["bill_id"], build_stream_config(workspace, "bills", None)
    )
    await_all([query])
    is_valid = col("target") == "valid"
    return (
        stored_rows(saved, "valid")
        .groupBy("bill_id")
        .agg(
            F.max(when(is_valid, col("total_bill"))).alias("total_bill"),
            count_if(is_valid).alias("valid_rows"),
            count_if(~is_valid).alias("quarantined_rows"),
        )
    )
