"""Ingest CSV feeds from the landing zone (raw lines in the ``landed_csv`` table) and from exported files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from assayer import InputConfig, OutputConfig, RunConfig, check_and_save
from assayer.jobs.common import AS_OF, load_packaged_rules, read_table, stored_rows
from assayer.operators.feeds import union_all
from assayer.sources.csv_lines import (
    LOADED,
    infer_schemas,
    get_valid_records,
    parse_lines,
    get_rejected_lines,
)
from assayer.sources.workspace import Workspace

BILL_SCHEMA = "total_bill double, tip double, sex string, smoker string, bill_day string, meal_time string, party_size int"
# Torque is an exact decimal, with just enough digits to compute torque * 10 to the nearest cent.
MACHINE_LOG_SCHEMA = "id string, product string, type string, temperature double, torque decimal(22,4), wear bigint, failure bigint"
MAINTENANCE_CYCLE_DAYS = 30
BILL_EXPORT_OPTIONS = {"header": True, "nullValue": "NULL", "multiLine": True}


def read_feed_lines(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the raw CSV lines for one feed from ``landed_csv``."""
    return read_table(spark, data_dir, "landed_csv").filter(col("feed") == feed)


def bills_csv_ingest(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load raw bills into a typed bronze table and quarantine the lines that don't match its schema.

    Returns each line's status, along with the parsed values for loaded lines.
    """
    workspace = workspace or Workspace(spark)
    parsed_df = parse_lines(read_feed_lines(spark, data_dir, "bills"), BILL_SCHEMA)
    bronze_df, rejected_df = workspace.store_all(
        bronze=get_valid_records(parsed_df), quarantine=get_rejected_lines(parsed_df)
    )
    return union_all(
        [
            rejected_df.select("line_id", "status"),
            bronze_df.withColumn("status", lit(LOADED)),
        ]
    )


def machine_log_to_bronze(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Build the bronze sensor and maintenance tables from the raw machine log and return them joined on ``line_id``."""
    workspace = workspace or Workspace(spark)
    parsed_df = parse_lines(
        read_feed_lines(spark, data_dir, "machine_log"),
        MACHINE_LOG_SCHEMA,
        allow_nan=False,
    )
    log_df = get_valid_records(parsed_df)
    sensors_df, maintenance_df, _ = workspace.store_all(
        sensors=_to_sensor_records(log_df),
        maintenance=_to_maintenance_records(log_df),
        unreadable=get_rejected_lines(parsed_df),
    )
    return sensors_df.join(maintenance_df.drop("machine_id"), "line_id")


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each landed file to help identify files with a corrupt column."""
    return infer_schemas(read_table(spark, data_dir, "landed_csv"))


def check_exported_bills(export_dir: str, workspace: Workspace) -> DataFrame:
    """Validate CSV bill exports, read with headers and schema inference, and return all saved rows.

    Silver is written as ORC for the warehouse, and the quarantine as JSON Lines for manual review.
    """
    config = RunConfig(
        "exported_bills",
        InputConfig(export_dir, "csv", {**BILL_EXPORT_OPTIONS, "inferSchema": True}),
        OutputConfig(workspace.path("silver"), "orc", mode="overwrite"),
        OutputConfig(workspace.path("quarantine"), "json", mode="overwrite"),
    )
    saved_results = check_and_save(
        workspace.spark, config, load_packaged_rules("bills")
    )
    bill_id = col("bill_id").cast(
        "bigint"
    )  # Schema inference yields int if an export has only small IDs
    return stored_rows(saved_results).select(
        "target", bill_id, "total_bill", "bill_day", "errors", "warnings"
    )


def _to_sensor_records(log_df: DataFrame) -> DataFrame:
    return log_df.selectExpr(
        "line_id",
        "'SEN-' || id AS sensor_id",
        "product AS machine_id",
        "temperature AS reading_value",
        "try_cast(torque AS int) AS battery_level",
        "CASE type WHEN 'L' THEN 'Zone-A' WHEN 'M' THEN 'Zone-B' ELSE 'Zone-C' END AS facility_zone",
        "failure = 0 AS is_active",
        "'v' || type || '.1' AS firmware_version",
    )


def _to_maintenance_records(log_df: DataFrame) -> DataFrame:
    return log_df.selectExpr(
        "line_id",
        "'MTN-' || id AS maintenance_id",
        "product AS machine_id",
        "IF(failure = 1, 'corrective', 'preventive') AS maintenance_type",
        f"DATE '{AS_OF.date()}' - int(wear % {MAINTENANCE_CYCLE_DAYS}) AS maintenance_date",
        "try_cast(wear AS int) AS duration_minutes",
        "try_cast(torque * 10 AS decimal(10,2)) AS cost",
    )
