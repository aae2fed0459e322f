"""Join per-key lookup values to a DataFrame without duplicating rows, dropping rows or skewing partitions.

Every dataset rule ends in such a join, and its input is the widest and largest DataFrame in a run.
The join strategy therefore avoids shuffling the input whenever the lookup can be broadcast:

* For small or streaming inputs, Spark chooses the join strategy.
* For large inputs, the lookup is measured first and broadcast if it is within the broadcast limit.
  Spark could detect this too, but only after shuffling the input.
* Above the limit, lookups with the same join key are merged so that the input is shuffled once for all
  of them, and each hot key is salted in proportion to its row count. A key that is a superset of another
  shares that shuffle too. Broadcast lookups are joined afterwards to keep their columns out of the shuffle.

Size only affects the join strategy. The result is always lazy, so rows and lookup values stay in sync
when the source data changes. Under `assayer.runtime.fixed_inputs`, a measured lookup is also materialized.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, first, lit, struct, when

from assayer.functions.columns import all_of, helper_name, label, named
from assayer.operators.feeds import union_all
from assayer.operators.salting import (
    KeyedJoin,
    salted_left_join,
    get_shuffle_partitions,
)
from assayer.runtime import (
    get_broadcast_limit,
    is_small,
    measure_size_bytes,
    materialize_if_inputs_fixed,
)

# One (input expression text, lookup column type) pair for each column of a lookup's join key.
_KeySet = tuple[tuple[str, str], ...]


@dataclass(frozen=True, eq=False)
class Lookup:
    """A lookup table, ``values``, with at most one row per key, and its join settings.

    Attributes:
        keys: maps the key columns of ``values`` to expressions on the input DataFrame. If empty, the
            single row of ``values`` is added to every input row.
        null_matches: whether to use null-safe equality on the keys. The join is faster without it.
        repeatable: False if ``values`` is non-deterministic. Under `fixed_inputs` it is then
            materialized even for small inputs, so that all uses of the result are consistent.
        defaults: fill values for nulls, by column name.
    """

    values: DataFrame
    keys: Mapping[str, Column]
    null_matches: bool = True
    repeatable: bool = True
    defaults: Mapping[str, object] = field(default_factory=dict)

    def within(self, scope: Column) -> Lookup:
        """Return a copy that evaluates computed keys only for rows in ``scope``, so they can't raise on other rows."""
        scoped_keys = {
            name: key if label(key).isidentifier() else when(scope, key)
            for name, key in self.keys.items()
        }
        return replace(self, keys=scoped_keys)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, Column],
    *,
    origin: DataFrame | None = None,
    null_matches: bool = True,
) -> DataFrame:
    """Join a single lookup via `join_lookups`. ``on`` lists shared columns, or is a mapping like `Lookup.keys`."""
    keys = on if isinstance(on, Mapping) else {name: named(name) for name in on}
    return join_lookups(df, [Lookup(lookup_df, keys, null_matches)], origin)


def join_lookups(
    df: DataFrame, lookups: Sequence[Lookup], origin: DataFrame | None = None
) -> DataFrame:
    """Left join the lookups to ``df``. Unmatched rows get null unless the lookup defines a default.

    If ``df`` is the result of earlier joins, ``origin`` is the DataFrame before those joins. It is used
    to estimate size and detect hot keys, so the earlier joins are not recomputed.
    """
    if not lookups:
        return df
    origin = df if origin is None else origin
    is_large = not (df.isStreaming or is_small(origin))
    broadcast_limit = get_broadcast_limit(df.sparkSession)
    unsalted_lookups = []
    shuffle_lookups = defaultdict(list)
    for lookup in lookups:
        lookup_df, keys = _alias_lookup_keys(lookup.values, lookup.keys)
        if is_large or not lookup.repeatable:
            lookup_df = materialize_if_inputs_fixed(lookup_df)
        if not (is_large and keys):
            unsalted_lookups.append(replace(lookup, values=lookup_df, keys=keys))
        elif (size_bytes := measure_size_bytes(lookup_df)) <= broadcast_limit:
            unsalted_lookups.append(
                replace(lookup, values=broadcast(lookup_df), keys=keys)
            )
        else:
            normalized_lookup = replace(
                lookup,
                values=lookup_df,
                keys=dict(sorted(keys.items(), key=lambda item: label(item[1]))),
            )
            shuffle_lookups[_get_key_set(normalized_lookup)].append(
                (normalized_lookup, size_bytes)
            )

    for chain in _group_nested_key_sets(shuffle_lookups):
        key_parts = tuple(dict.fromkeys(part for key_set in chain for part in key_set))
        df = salted_left_join(
            df,
            [
                _build_shuffle_join(
                    shuffle_lookups[key_set], key_parts, broadcast_limit
                )
                for key_set in chain
            ],
            origin,
        )
        df = df.drop(
            *(
                name
                for key_set in chain
                for lookup, _ in shuffle_lookups[key_set]
                for name in lookup.keys
            )
        )
    for lookup in unsalted_lookups:
        df = _left_join(df, lookup.values, lookup.keys, lookup.null_matches)

    filled_cols = {
        name: coalesce(named(name), lit(value))
        for lookup in lookups
        for name, value in lookup.defaults.items()
    }
    return df.withColumns(filled_cols) if filled_cols else df


def join_lookup_unsalted(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Like `join_lookup`, but as one lazy join. Use when ``df`` has no hot keys or the lookup is already broadcast."""
    return _left_join(df, *_alias_lookup_keys(lookup_df, on))


def _get_key_set(lookup: Lookup) -> _KeySet:
    return tuple(
        (label(key), lookup.values.schema[name].dataType.simpleString())
        for name, key in lookup.keys.items()
    )


def _group_nested_key_sets(key_sets: Iterable[_KeySet]) -> list[list[_KeySet]]:
    """Group key sets into chains in which each key set is a superset of the previous one."""
    chains = []
    for key_set in sorted(key_sets, key=len):
        if matching_chain := next(
            (chain for chain in chains if set(chain[-1]) <= set(key_set)), None
        ):
            matching_chain.append(key_set)
        else:
            chains.append([key_set])
    return chains


def _build_shuffle_join(
    sized_lookups: Sequence[tuple[Lookup, int]],
    key_parts: _KeySet,
    broadcast_limit: int,
) -> KeyedJoin:
    """Build one join for (lookup, size) pairs with the same join keys, ordering the keys by ``key_parts``."""
    merged = _merged([lookup for lookup, _ in sized_lookups])
    total_bytes = sum(size_bytes for _, size_bytes in sized_lookups)
    key_names = dict(zip(_get_key_set(merged), merged.keys))
    keys = {
        key_names[part]: merged.keys[key_names[part]]
        for part in key_parts
        if part in key_names
    }
    # A hash join avoids sorting the input, but each partition of the lookup must fit in memory.
    strategy = (
        "shuffle_hash"
        if total_bytes
        <= broadcast_limit * get_shuffle_partitions(merged.values.sparkSession)
        else "merge"
    )
    return KeyedJoin(
        merged.values,
        keys,
        _build_join_condition(merged.keys, merged.null_matches),
        strategy,
    )


def _merged(lookups: Sequence[Lookup]) -> Lookup:
    """Merge lookups with the same join keys into a single lookup."""
    if len(lookups) == 1:
        return lookups[0]
    keys = lookups[0].keys

    def align_keys(lookup: Lookup) -> DataFrame:
        lookup_df = lookup.values.withColumnsRenamed(dict(zip(lookup.keys, keys)))
        return (
            lookup_df
            if lookup.null_matches
            else lookup_df.filter(all_of(col(name).isNotNull() for name in keys))
        )

    union_df = union_all(map(align_keys, lookups))
    first_non_null_aggs = [
        first(named(name), ignorenulls=True).alias(name)
        for name in union_df.columns
        if name not in keys
    ]
    return Lookup(
        union_df.groupBy(*keys).agg(*first_non_null_aggs),
        keys,
        any(lookup.null_matches for lookup in lookups),
    )


def _alias_lookup_keys(
    lookup_df: DataFrame, on: Sequence[str] | Mapping[str, Column]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the lookup with its keys aliased to avoid name collisions, and the input expression for each alias."""
    input_keys = on if isinstance(on, Mapping) else {name: named(name) for name in on}
    aliases = {name: helper_name("key") for name in input_keys}
    return lookup_df.withColumnsRenamed(aliases), {
        aliases[name]: key for name, key in input_keys.items()
    }


def _left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Mapping[str, Column],
    null_matches: bool = True,
) -> DataFrame:
    if not keys:
        struct_col = helper_name("values")
        return (
            df.withColumn(struct_col, lookup_df.select(struct("*")).scalar())
            .select("*", f"{struct_col}.*")
            .drop(struct_col)
        )
    return df.join(lookup_df, _build_join_condition(keys, null_matches), "left").drop(
        *keys
    )


def _build_join_condition(keys: Mapping[str, Column], null_matches: bool) -> Column:
    return all_of(
        key.eqNullSafe(col(name)) if null_matches else key == col(name)
        for name, key in keys.items()
    )
