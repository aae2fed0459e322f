"""Save checked rows to their output and quarantine, and the run's metrics to the metrics table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, when

from assayer.functions.columns import named
from assayer.monitoring.metrics import measure, observe_metrics, save_metrics
from assayer.plans.results import get_invalid, get_valid, has_issues
from assayer.plans.run import Run
from assayer.runtime import has_large_shuffle_join, map_concurrently
from assayer.sources.config import ConfigError, OutputConfig, RunConfig
from assayer.sources.readers import read_stored
from assayer.sources.writers import write
from assayer.streaming.sinks import BATCH_COLUMNS, write_batch

# If at least this fraction of a join's evenly distributed rows is quarantined, files are large enough without rebalancing.
_DENSE_QUARANTINE_RATIO = 0.1


@dataclass(frozen=True)
class SavedResults:
    """A handle to a run's saved results. Each property reads the current contents of its sink on access.

    ``checked`` is the unevaluated checked DataFrame. It only supplies the schema, so sinks with no files can be read.
    """

    spark: SparkSession
    config: RunConfig
    run: Run | None = None
    checked: DataFrame | None = None

    @property
    def output(self) -> DataFrame:
        return self._stored(self.config.output_config)

    @property
    def quarantine(self) -> DataFrame:
        return self._stored(self.config.quarantine_config)

    def _stored(self, sink: OutputConfig) -> DataFrame:
        schema = (
            None
            if self.checked is None
            else select_sink_rows(sink, self.checked, self.config, self.run).schema
        )
        return read_stored(self.spark, sink, schema).drop(*BATCH_COLUMNS)


def get_sinks(config: RunConfig) -> list[OutputConfig]:
    """The configured output and quarantine; there must be at least one."""
    sinks = [
        sink
        for sink in (config.output_config, config.quarantine_config)
        if sink is not None
    ]
    if not sinks:
        raise ConfigError(f"run configuration '{config.name}' lacks output_config")
    if len({sink.location for sink in sinks}) < len(sinks):
        raise ConfigError(
            f"run configuration '{config.name}' has one location for output and quarantine"
        )
    return sinks


def select_sink_rows(
    sink: OutputConfig, checked_df: DataFrame, config: RunConfig, run: Run
) -> DataFrame:
    """Return the checked rows routed to ``sink``. Without a quarantine, the output gets all rows with their issues."""
    if sink is config.quarantine_config:
        return get_invalid(checked_df, run.columns)
    if config.quarantine_config is None:
        return checked_df
    return get_valid(checked_df, run.columns, strict=config.strict_split)


def save_results(
    checked_df: DataFrame,
    config: RunConfig,
    run: Run,
    *,
    quarantine_first: bool = False,
    flagged: DataFrame | None = None,
) -> SavedResults:
    """Write a checked batch to its sinks concurrently, then append metrics computed over all its rows.

    If the checks shuffle the rows, the result is cached so the shuffle runs once for both sinks. The cache
    preserves lineage and therefore tolerates executor loss. If given, ``flagged`` is cached instead; it is
    a narrower DataFrame of which ``checked_df`` is a projection. With ``quarantine_first``, the sinks are
    written sequentially. The quarantine write evaluates every rule, so a rule that raises then fails the
    call before anything is stored.
    """
    config.require()
    spark = checked_df.sparkSession
    sinks = get_sinks(config)
    can_cache = len(sinks) > 1 and config.cache_checked in (None, True)
    reuse_shuffle = can_cache and has_large_shuffle_join(checked_df)
    should_cache = can_cache and (reuse_shuffle or config.cache_checked)
    with (
        _cached(checked_df if flagged is None else flagged)
        if should_cache
        else nullcontext()
    ):
        sink_configs = [
            _with_default_layout(
                sink, config, run, checked_df if reuse_shuffle else None
            )
            for sink in sinks
        ]
        source_dfs = [checked_df] * len(sinks)
        custom_metrics = config.custom_metrics
        get_metrics = partial(measure, checked_df, custom_metrics, run.columns)
        if config.metrics_config and _reads_each_row_once(sink_configs[0]):
            source_dfs[0], get_metrics = observe_metrics(
                _prepare_for_observation(checked_df, config, run),
                custom_metrics,
                run.columns,
            )
        sink_dfs = [
            select_sink_rows(sink, source_df, config, run)
            for sink, source_df in zip(sinks, source_dfs)
        ]
        pending_writes = list(zip(sink_dfs, sink_configs))
        if quarantine_first:
            _write_to_sink(*pending_writes.pop(), run)
        map_concurrently(
            spark, lambda write_args: _write_to_sink(*write_args, run), pending_writes
        )
        if config.metrics_config:
            save_metrics(spark, get_metrics(), run, config)
    return SavedResults(spark, config, run, checked_df)


@contextmanager
def _cached(df: DataFrame) -> Iterator[None]:
    df.persist(
        StorageLevel.MEMORY_AND_DISK
    )  # Serialized, so the cache size is measured rather than estimated
    try:
        yield
    finally:
        df.unpersist()


def _with_default_layout(
    sink: OutputConfig, config: RunConfig, run: Run, shuffled: DataFrame | None
) -> OutputConfig:
    """Apply the default ``rebalance`` setting if the sink has none.

    Only the quarantine is rebalanced. This is skipped if it is unpartitioned and receives a large
    fraction of checked rows that are already ``shuffled`` and cached.
    """
    if sink.rebalance is not None:
        return sink
    is_quarantine = sink is config.quarantine_config
    if not is_quarantine or sink.partition_by or shuffled is None:
        return replace(sink, rebalance=is_quarantine)
    quarantine_ratio = (
        shuffled.agg(avg(has_issues(run.columns).cast("int"))).first()[0] or 0
    )
    return replace(sink, rebalance=quarantine_ratio < _DENSE_QUARANTINE_RATIO)


def _reads_each_row_once(sink: OutputConfig) -> bool:
    """Return whether writing to ``sink`` reads each row exactly once, as observed metrics require.

    An ignored write reads no rows, and tasks upstream of a shuffle are double-counted if their executor is lost.
    """
    return sink.mode != "ignore" and not sink.rebalance


def _prepare_for_observation(
    checked_df: DataFrame, config: RunConfig, run: Run
) -> DataFrame:
    """Reduce the issue columns to flags when neither the metrics nor the first sink need their contents.

    ``observe`` prevents column pruning, so they would otherwise be computed in full.
    """
    if config.custom_metrics or len(get_sinks(config)) == 1:
        return checked_df
    return checked_df.withColumns(
        {name: when(named(name).isNotNull(), True) for name in run.columns}
    )


def _write_to_sink(rows: DataFrame, sink: OutputConfig, run: Run) -> None:
    if run.batch_no is None:
        write(rows, sink)
    else:
        write_batch(rows, sink, run)
