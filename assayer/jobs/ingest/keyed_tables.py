"""Assign consecutive surrogate keys to rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from assayer.jobs.common import AS_OF, read_table
from assayer.operators.lookup import join_lookup
from assayer.operators.ordering import build_dimension, with_row_ids
from assayer.runtime import fixed_inputs
from assayer.sources.workspace import Workspace

PAYER_COLUMNS = ["sex", "smoker"]


@fixed_inputs()
def bills_to_users_and_orders(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Normalize bills into a ``users`` dimension and an ``orders`` table, and return the orders.

    A payer with a null ``sex`` or ``smoker`` gets a ``user_id`` in the dimension, but no order references it.
    """
    workspace = workspace or Workspace(spark)
    bills_df = read_table(spark, data_dir, "dining_bills").select(
        "bill_id", "total_bill", *PAYER_COLUMNS
    )

    email = expr("lower(sex) || '.' || lower(smoker) || '@example.com'")
    users_df = workspace.store(
        "users",
        build_dimension(bills_df, PAYER_COLUMNS, "user_id").withColumn("email", email),
    )
    orders_df = join_lookup(
        with_row_ids(bills_df, ["bill_id"], "order_id"),
        users_df.dropna(subset=PAYER_COLUMNS),
        PAYER_COLUMNS,
    ).select(
        "order_id",
        "bill_id",
        "user_id",
        "email",
        col("total_bill").alias("total_amount"),
        lit(AS_OF.date().isoformat()).alias("order_on"),
    )
    return workspace.store("orders", orders_df)


def consecutive_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row IDs to sensor readings in timestamp order, including duplicates, for traceability."""
    readings_df = read_table(spark, data_dir, "sensor_readings").select(
        "measurement_id", "reading_timestamp"
    )
    return with_row_ids(readings_df, ["reading_timestamp", "measurement_id"])
