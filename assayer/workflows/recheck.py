"""Reprocess quarantined rows after the rules or their reference data have changed."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from assayer.functions.columns import all_of
from assayer.plans.declared import Checks
from assayer.plans.evaluation import need_other_rows
from assayer.plans.results import split
from assayer.plans.run import Run
from assayer.runtime import fixed_inputs, materialize
from assayer.sources.config import ConfigError, RunConfig
from assayer.sources.readers import read_stored
from assayer.sources.workspace import Workspace
from assayer.sources.writers import write
from assayer.workflows.checker import Checker

logger = logging.getLogger(__name__)


@fixed_inputs()
def recheck_quarantine(
    spark: SparkSession,
    config: RunConfig,
    checks: Checks | None,
    keys: Sequence[str],
    run: Run | None = None,
    **settings: Any,
) -> DataFrame:
    """Recheck only the quarantined rows and return those released to the output.

    Rows that are now valid are appended to the output unless their unique ``keys`` already exist there.
    The quarantine is overwritten last with the updated issues, so its mode must be ``overwrite``. A failure
    before that step is safe to retry. A failure during the overwrite may leave the quarantine incomplete, so
    all its rows are first backed up to a new Parquet folder, whose path is logged and added to any overwrite error.

    ``checks`` and ``settings`` are passed to `Checker.of`.
    """
    config.require("output_config", "quarantine_config")
    if config.quarantine_config.mode != "overwrite":
        raise ConfigError(
            "a recheck rewrites the quarantine, so give quarantine_config the mode 'overwrite' for it"
        )
    checker = Checker.of(spark, config, checks, **settings)
    if need_other_rows(checker.rules):
        raise ValueError(
            "rules that look at other rows can't be judged on the quarantine alone; check the whole input"
        )
    run = run or config.new_run()

    backup = Workspace(spark)
    rechecked_df = backup.store(
        "quarantine", checker.check(read_stored(spark, config.quarantine_config), run)
    )
    valid_df, invalid_df = split(rechecked_df, run.columns, strict=config.strict_split)
    existing_df = read_stored(spark, config.output_config)
    released_df = materialize(
        valid_df.join(
            existing_df,
            all_of(valid_df[key].eqNullSafe(existing_df[key]) for key in keys),
            "left_anti",
        )
    )

    write(released_df, replace(config.output_config, mode="append"))
    backup_message = f"a copy of all rows of {config.quarantine_config.location} is in {backup.path('quarantine')}"
    logger.info("rewriting the quarantine; %s", backup_message)
    try:
        write(invalid_df, config.quarantine_config)
    except BaseException as error:
        error.add_note(backup_message)
        raise
    return released_df
