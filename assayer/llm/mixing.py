"""Temperature-based source mixing, sampled as permuted blocks under a token budget.

A source's weight is its fraction of the tokens raised to an exponent, then normalised: 1 keeps the
original distribution, and 0 weights all sources equally. The exponent is found by bisection. Each
source's documents are then hashed into blocks. Every epoch iterates over the blocks in a new
pseudo-random order, until the source's budget is exhausted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from assayer.functions.columns import helper_name, named
from assayer.llm.frames import (
    document_key,
    stored,
    text_or_empty,
    with_exclusive_prefix_sum,
)
from assayer.operators.lookup import join_lookup

MIXTURE_COLUMNS = ("n_tokens", "source_weight", "epoch", "position")

_BISECTION_STEPS = 50
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixTarget:
    """Target entropy, epoch limit and token budget for a mixture.

    Attributes:
        entropy: the target entropy of the weights, as a fraction of the entropy of uniform weights.
            The source distribution is flattened only as much as needed to reach it.
        max_epochs: the maximum number of passes over a source. Takes precedence over ``entropy``.
        tokens: the mixture size in tokens. Defaults to the corpus size.
    """

    entropy: float = 1.0
    max_epochs: float = 4.0
    tokens: int | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1 or self.max_epochs <= 0 or (self.tokens or 0) < 0:
            raise ValueError(
                "entropy must be from 0 to 1, max_epochs positive, and tokens not negative"
            )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    *,
    tokens: Column | None = None,
    block_tokens: int = 16_384,
    seed: int = 0,
    prefix: str = "",
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the sampled mixture, in which each input row appears zero or more times.

    Adds ``n_tokens``, ``source_weight``, ``epoch`` (zero-based) and ``position`` (0 to 1). Sorting by
    position gives a training order with the same source weights throughout. Each source is within half
    a document of its budget, and the sample counts of its documents differ by at most one.
    The result depends on the rows and the seed, not on row order or partitioning. Null is treated as a
    separate source. Duplicate rows and rows with null or duplicate ids are sampled like any other document.

    Args:
        tokens: each document's token count, clamped to at least 1. Defaults to its word count plus an end marker.
        block_tokens: the target number of tokens per block.
        prefix: the prefix for the added column names.
    """
    source_col, size_col, hash_col, block_col, offset_col, schedule_col = map(
        helper_name, ("source", "size", "draw", "block", "offset", "visit")
    )
    if tokens is None:
        tokens = regexp_count(text_or_empty(text_column), lit(r"\S+")) + 1
    sized_docs = docs.withColumns(
        {
            source_col: struct(named(source_column).alias("name")),
            size_col: greatest(tokens.cast("bigint"), lit(1)),
            hash_col: xxhash64(lit(seed), document_key(id_column, text_column)),
        }
    )
    sizes = stored(sized_docs.select(source_col, size_col, hash_col))
    budgets = compute_source_budgets(
        sizes.groupBy(col(source_col).alias("source")).agg(
            F.sum(size_col).alias("tokens")
        ),
        target,
    )
    block_counts = budgets.select(
        col("source").alias(source_col),
        ceil(col("tokens") / block_tokens).alias(block_col),
    )

    def assign_blocks(df: DataFrame) -> DataFrame:
        block_key = struct(
            col(source_col).alias("source"), pmod(hash_col, block_col).alias("number")
        )
        return join_lookup(
            df, block_counts, [source_col], null_matches=False
        ).withColumn(block_col, block_key)

    blocks = stored(
        assign_blocks(sizes)
        .groupBy(col(block_col).alias("block"))
        .agg(F.sum(size_col).alias("block_tokens"))
    )
    schedule = _schedule_blocks(blocks, budgets, seed).select(
        col("block").alias(block_col), struct("*").alias(schedule_col)
    )
    window = (
        Window.partitionBy(block_col)
        .orderBy(hash_col, size_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    scheduled_docs = (
        assign_blocks(sized_docs)
        .withColumn(offset_col, F.sum(size_col).over(window) - col(size_col) / 2)
        .join(schedule, block_col)
    )
    position = try_divide(
        col(f"{schedule_col}.start") + col(offset_col), col(f"{schedule_col}.budget")
    )
    output_columns = zip(
        MIXTURE_COLUMNS,
        (
            col(size_col),
            col(f"{schedule_col}.weight"),
            col(f"{schedule_col}.epoch"),
            position,
        ),
    )
    mixture = scheduled_docs.filter(position < 1).withColumns(
        {prefix + name: value for name, value in output_columns}
    )
    return mixture.drop(
        source_col, size_col, hash_col, block_col, offset_col, schedule_col
    )


def compute_source_budgets(sources: DataFrame, target: MixTarget) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget`` to a DataFrame with one row per source and positive ``tokens``.

    Sources of equal size have equal weights, so only the distinct sizes are collected. A corpus of n
    tokens has fewer than sqrt(2n) distinct sizes, regardless of the number of sources.
    """
    sources = stored(sources)
    histogram = sources.groupBy("tokens").count().toArrow().sort_by("tokens")
    sizes, counts = (
        column.to_numpy().astype(np.float64) for column in histogram.columns
    )
    budget = float(sizes @ counts if target.tokens is None else target.tokens)
    exponent = _solve_exponent(sizes, counts, budget, target) if len(sizes) else 1.0
    weight = try_divide(F.pow("tokens", exponent), lit(float(sizes**exponent @ counts)))
    return sources.withColumns(
        {
            "exponent": lit(exponent),
            "weight": weight,
            "budget": F.round(weight * budget).cast("bigint"),
        }
    )


def _solve_exponent(
    sizes: np.ndarray, counts: np.ndarray, budget: float, target: MixTarget
) -> float:
    """Find the exponent for ``target``. Lowering it increases both the entropy and the smallest source's epoch count."""

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def meets_entropy_target(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent))) @ counts
        )
        return entropy >= target.entropy * np.log(counts.sum()) - _TOLERANCE

    def is_within_epoch_limit(exponent: float) -> bool:
        return (
            compute_weights(exponent) * budget / sizes
        ).max() <= target.max_epochs + _TOLERANCE

    if not is_within_epoch_limit(1.0):
        raise ValueError(
            f"{budget:.0f} tokens would take more than {target.max_epochs} epochs of the whole corpus"
        )
    entropy_exponent = (
        0.0
        if target.entropy == 1
        else _bisect(meets_entropy_target, good=0.0, wanted=1.0)
    )
    return _bisect(is_within_epoch_limit, good=1.0, wanted=entropy_exponent)


def _bisect(predicate: Callable[[float], bool], good: float, wanted: float) -> float:
    """Return the value closest to ``wanted`` that satisfies ``predicate``.

    The predicate must be true at ``good`` and change at most once over the interval.
    """
    if predicate(wanted):
        return wanted
    for _ in range(_BISECTION_STEPS):
        mid = (good + wanted) / 2
        good, wanted = (mid, wanted) if predicate(mid) else (good, mid)
    return good


def _schedule_blocks(blocks: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Return one row per block and epoch within budget, with ``start`` as its token offset in the source's sample."""
    last_epoch = greatest(ceil(col("budget") / col("tokens")) - 1, lit(0)).cast("int")
    blocks_with_budget = join_lookup(
        blocks.withColumn("source", col("block.source")),
        budgets,
        ["source"],
        null_matches=False,
    )
    block_epochs = stored(
        blocks_with_budget.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    )
    sort_hash = xxhash64(lit(seed), "epoch", "block")
    schedule = with_exclusive_prefix_sum(
        block_epochs,
        "start",
        col("block_tokens"),
        sort_hash,
        ["source"],
        tier=col("epoch"),
    )
    return schedule.filter(col("start") < col("budget")).select(
        "block", "epoch", "start", "budget", "weight"
    )
