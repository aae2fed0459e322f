"""Validate shop orders against an accounts reference table with late-arriving rows."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from assayer import InputConfig, RunConfig, check_and_save
from assayer.jobs.common import deploy_resource, stored_rows
from assayer.jobs.custom_checks import has_no_capitals
from assayer.operators.feeds import union_feeds
from assayer.sources.workspace import Workspace
from assayer.workflows.layers import refresh_layers
from assayer.workflows.loads import check_and_save_loads
from assayer.workflows.recheck import recheck_quarantine
from assayer.workflows.saving import SavedResults


class OrderFlows:
    """Scheduled, layered and recheck flows that share a run config but write separate silver and quarantine outputs."""

    def __init__(
        self, workspace: Workspace, orders: InputConfig, accounts: InputConfig
    ) -> None:
        self.workspace = workspace
        self.config = RunConfig(
            "shop_orders",
            orders,
            checks_location=deploy_resource(workspace, "rules/order_users.yml"),
            reference_tables={"accounts": accounts},
            custom_checks={"has_no_capitals": has_no_capitals},
        )

    def run(self, load_batches: Collection[str]) -> dict[str, SavedResults]:
        """Validate orders against the current accounts. Only the scheduled flow is limited to ``load_batches``."""
        spark = self.workspace.spark
        return {
            "scheduled": check_and_save_loads(
                spark, self._for_flow("scheduled"), "load_batch", load_batches
            ),
            "layered": refresh_layers(spark, self._for_flow("layered")),
            "recheck": check_and_save(spark, self._for_flow("recheck")),
        }

    def catch_up(self) -> None:
        """Refresh the layers and recheck quarantine after late accounts arrive. Scheduled loads are not reprocessed."""
        refresh_layers(self.workspace.spark, self._for_flow("layered"))
        recheck_quarantine(
            self.workspace.spark, self._for_flow("recheck"), None, ["record_id"]
        )

    def _for_flow(self, flow: str) -> RunConfig:
        silver_config, quarantine_config = (
            self.workspace.output(f"{flow}_{sink}") for sink in ("silver", "quarantine")
        )
        return replace(
            self.config,
            output_config=silver_config,
            quarantine_config=quarantine_config,
        )


def summarize_orders_by_flow(results_by_flow: Mapping[str, SavedResults]) -> DataFrame:
    """Return the current silver and quarantine row counts and the failed rules for each flow and order."""
    orders_df = union_feeds(
        {flow: stored_rows(results) for flow, results in results_by_flow.items()},
        "flow",
    )
    in_silver = col("target") == "silver"
    return orders_df.groupBy("flow", "record_id").agg(
        count_if(in_silver).alias("silver_rows"),
        count_if(~in_silver).alias("quarantine_rows"),
        *(F.max(issue_col).alias(issue_col) for issue_col in ("errors", "warnings")),
    )
