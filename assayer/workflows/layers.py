"""Medallion workflow: a bronze view, a checked view on top of it, and the silver and quarantine tables."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession

from assayer.plans.declared import Checks
from assayer.sources.config import RunConfig
from assayer.sources.readers import read_input
from assayer.workflows.checker import Checker, Transform
from assayer.workflows.saving import SavedResults


def refresh_layers(
    spark: SparkSession,
    config: RunConfig,
    checks: Checks | None = None,
    transform: Transform | None = None,
    **settings: Any,
) -> SavedResults:
    """Create the temp views ``NAME_bronze`` and ``NAME_checked``, and write silver and quarantine from the same input.

    ``transform`` applies business logic to the bronze rows before the checks. ``checks`` and ``settings``
    are passed to `Checker.of`. The views are not materialized, so they reflect changes to their input.
    """
    config.require("input_config", "output_config", "quarantine_config")
    checker = Checker.of(spark, config, checks, transform=transform, **settings)
    run = config.new_run()

    bronze_df = read_input(spark, config.input_config)
    bronze_df.createOrReplaceTempView(f"{config.name}_bronze")
    checker.check(bronze_df, run).createOrReplaceTempView(f"{config.name}_checked")
    return checker.save(bronze_df, run)
