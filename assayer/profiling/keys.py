"""Discover a table's unique keys from its data."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import hll_sketch_estimate, lit, xxhash64

from assayer.functions.columns import named, quote
from assayer.operators.feeds import union_all
from assayer.operators.sketches import distinct_sketch, aggregate_sketches
from assayer.plans.declared import PROPOSED, declare_rule
from assayer.profiling.summary import get_type_kind
from assayer.runtime import is_small

Key = tuple[str, ...]

MAX_KEY_WIDTH = 3
_SCREENING_ROWS = 10_000
_CANDIDATES_PER_JOB = 16
# The HLL sketch's standard error is 1.6%, so a true key's estimated distinct ratio is well above this threshold.
_MIN_DISTINCT_RATIO = 0.8


@dataclass(frozen=True)
class KeySearchResult:
    """A table's minimal keys, ordered by column count and then schema order, with a human-readable reason."""

    keys: list[Key]
    reason: str

    @property
    def primary_key(self) -> Key:
        """The first key, or an empty tuple if none was found."""
        return self.keys[0] if self.keys else ()

    def uniqueness_rules(self) -> list[dict[str, Any]]:
        """Return a proposed uniqueness rule for the primary key, or an empty list if there is no key."""
        if not self.keys:
            return []
        arguments = {"columns": [quote(name) for name in self.primary_key]}
        name = f"{'_'.join(self.primary_key)}_unique"
        return [
            declare_rule(
                "is_unique",
                arguments,
                name=name,
                status=PROPOSED,
                user_metadata={"reason": self.reason},
            )
        ]


def find_keys(
    df: DataFrame, max_width: int = MAX_KEY_WIDTH, *, narrowest_only: bool = False
) -> KeySearchResult:
    """Find all minimal sets of up to ``max_width`` non-nested columns that are unique and non-null.

    The search adds one column at a time and skips supersets of known keys. Checking the first rows
    for duplicates prunes most candidates cheaply, and on large tables an HLL sketch prunes more without
    a shuffle. The remaining candidates are verified exactly against all rows.
    """
    columns = [
        field.name for field in df.schema if get_type_kind(field.dataType) != "nested"
    ]
    row_count, *non_null_counts = df.agg(
        F.count("*"), *(F.count(named(name)) for name in columns)
    ).first()
    non_null_columns = [
        name for name, count in zip(columns, non_null_counts) if count == row_count
    ]
    # Hash the values to keep the collected sample small regardless of string length.
    sample_rows = df.select(*(xxhash64(named(name)) for name in non_null_columns)).head(
        _SCREENING_ROWS
    )
    sample_hashes = {
        name: [row[index] for row in sample_rows]
        for index, name in enumerate(non_null_columns)
    }

    keys: list[Key] = []
    for width in range(1, max_width + 1):
        candidates = [
            candidate
            for candidate in combinations(non_null_columns, width)
            if not any(set(key) <= set(candidate) for key in keys)
            and not _has_duplicates(zip(*(sample_hashes[name] for name in candidate)))
        ]
        if len(candidates) > 1 and not is_small(df):
            candidates = _filter_by_cardinality(df, candidates, row_count)
        keys += _iter_unique_keys(df, candidates)
        if keys and narrowest_only:
            break

    if keys:
        return KeySearchResult(keys, f"no null and no value twice in {row_count} rows")
    return KeySearchResult(
        [],
        f"every set of up to {max_width} columns has a null or a value twice in {row_count} rows",
    )


def _has_duplicates(values: Iterable[tuple]) -> bool:
    seen = set()
    for value in values:
        if value in seen:
            return True
        seen.add(value)
    return False


def _filter_by_cardinality(
    df: DataFrame, candidates: Sequence[Key], row_count: int
) -> list[Key]:
    """Return the candidates whose approximate distinct count is close to ``row_count``, using a single scan."""
    hash_exprs = [
        f"xxhash64({', '.join(map(quote, candidate))})" for candidate in candidates
    ]
    sketches = {
        f"candidate_{index}": distinct_sketch(hash_expr)
        for index, hash_expr in enumerate(hash_exprs)
    }
    estimates = (
        aggregate_sketches(df, [], sketches)
        .select(*map(hll_sketch_estimate, sketches))
        .first()
    )
    return [
        candidate
        for candidate, estimate in zip(candidates, estimates)
        if estimate >= _MIN_DISTINCT_RATIO * row_count
    ]


def _iter_unique_keys(df: DataFrame, candidates: Sequence[Key]) -> Iterator[Key]:
    """Yield the candidates with no duplicate values. Each check scans and shuffles only that candidate's columns."""
    if len(candidates) > _CANDIDATES_PER_JOB:
        # When many candidates fail, the cause is usually a duplicate row, which a single shuffle can detect.
        combined_key = tuple(
            dict.fromkeys(name for candidate in candidates for name in candidate)
        )
        if not any(_iter_unique_keys(df, [combined_key])):
            return
    for start in range(0, len(candidates), _CANDIDATES_PER_JOB):
        batch = candidates[start : start + _CANDIDATES_PER_JOB]
        duplicates = union_all(
            df.groupBy(*map(named, candidate))
            .agg(F.count("*").alias("_copies"))
            .filter("_copies > 1")
            .select(lit(index).alias("index"))
            for index, candidate in enumerate(batch)
        )
        non_unique_indices = {row[0] for row in duplicates.distinct().collect()}
        yield from (
            candidate
            for index, candidate in enumerate(batch)
            if index not in non_unique_indices
        )
