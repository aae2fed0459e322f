"""Row sampling to bound the cost of profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, rand, shiftrightunsigned, xxhash64

from assayer.functions.columns import helper_name, named

DEFAULT_SEED = 42
_DOUBLE_PRECISION_BITS = 53
_OVERSAMPLE_ROWS = 20
# With many duplicate keys, too few rows may fall below the threshold. It is then multiplied by this factor.
_WIDENING_FACTOR = 8


def sample_rows(
    df: DataFrame,
    fraction: float | None = None,
    limit: int | None = None,
    *,
    keys: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample each row with probability ``fraction`` and return at most ``limit`` rows.

    Each row gets a uniform random score. With ``keys`` the score is a hash of the key: rows with the
    same key are sampled together, and the sample is independent of row order and file layout. The
    limit keeps the lowest scores rather than the first rows read, to avoid bias toward any part of
    the table. The rows are counted first, so only about twice the limit need to be sorted.
    """
    if fraction is not None and not 0 <= fraction <= 1:
        raise ValueError(
            f"the sample fraction must lie between 0 and 1, got {fraction}"
        )
    if keys:
        key_hash = xxhash64(lit(seed), *map(named, keys))
        score = shiftrightunsigned(key_hash, 64 - _DOUBLE_PRECISION_BITS) / float(
            1 << _DOUBLE_PRECISION_BITS
        )
    else:
        score = rand(seed)

    score_col = helper_name("draw")
    max_score = 1.0 if fraction is None else fraction
    scored_df = df.withColumn(score_col, score)
    if limit is None:
        return scored_df.filter(col(score_col) < max_score).drop(score_col)

    threshold = 2 * (limit + _OVERSAMPLE_ROWS) / max(df.count(), 1)
    while (
        threshold < max_score
        and scored_df.filter(col(score_col) < threshold).count() < limit
    ):
        threshold *= _WIDENING_FACTOR
    return (
        scored_df.filter(col(score_col) < min(threshold, max_score))
        .orderBy(score_col)
        .limit(limit)
        .drop(score_col)
    )
