"""Promote rules between environments and merge rule sets, guarding against unexpected new row rejections."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, struct, when

from assayer.functions.columns import any_of, is_true
from assayer.governance.enforcement import StoredRule, load_rules, get_runnable_rules
from assayer.governance.history import (
    DEFINITION_COLUMNS,
    get_active_rules,
    with_validation_problem,
)
from assayer.plans.declared import Declaration, require_unique_names
from assayer.plans.evaluation import evaluate
from assayer.plans.rules import ERROR, Rule
from assayer.plans.usability import run_with_usable_rules
from assayer.runtime import create_local_df, map_concurrently, materialize
from assayer.sources.rule_store import (
    RULE_COLUMNS,
    RuleTable,
    select_rule_columns,
    rules_to_df,
)

PROMOTE, BLOCK = "promote", "block"

_KEY_COLUMNS = ["rule_set", "rule_name"]
_CONTENT_COLUMNS = [name for name in RULE_COLUMNS if name not in _KEY_COLUMNS]
_IMPACT_SCHEMA = (
    "rule_set string, input_rows long, target_rejected long, source_rejected long, "
    "newly_rejected long, newly_accepted long, decision string"
)


def promote_safe_changes(
    history_df: DataFrame, source_env: str, target_table: RuleTable
) -> DataFrame:
    """Sync ``target_table`` with the active rules in ``source_env``, comparing only rule definitions.

    Adding or updating an error rule could reject more rows, so it is ``blocked``, as is a malformed
    definition. Returns one row per rule with its ``action`` (add, remove, update or same) and its
    ``source_version``, ``target_version`` and ``final_version``.
    """
    source_df = with_validation_problem(
        select_rule_columns(get_active_rules(history_df, source_env))
    ).select(*_KEY_COLUMNS, struct(*_CONTENT_COLUMNS).alias("source"), "problem")
    target_df = (
        target_table.frame()
        .fillna({"criticality": ERROR})
        .select(*_KEY_COLUMNS, struct(*_CONTENT_COLUMNS).alias("target"))
    )
    source, target = col("source"), col("target")

    has_changed = any_of(
        ~source[name].eqNullSafe(target[name]) for name in DEFINITION_COLUMNS
    )
    action = (
        when(target.isNull(), "add")
        .when(source.isNull(), "remove")
        .when(has_changed, "update")
        .otherwise("same")
    )
    is_unsafe = col("problem").isNotNull() | (source["criticality"] == ERROR)
    is_blocked = is_true(action.isin("add", "update") & is_unsafe)
    final_rule = when(is_blocked | (action == "same"), target).otherwise(source)
    # Materialize the plan because it reads from the table that is about to be overwritten.
    plan_df = materialize(
        source_df.join(target_df, _KEY_COLUMNS, "full").withColumns(
            {"action": action, "blocked": is_blocked, "final": final_rule}
        )
    )

    target_table.save(
        plan_df.filter(col("final").isNotNull()).select(*_KEY_COLUMNS, "final.*"),
        mode="overwrite",
    )
    version_columns = [
        col(f"{side}.rule_version").alias(f"{side}_version")
        for side in ("source", "target", "final")
    ]
    return plan_df.select(*_KEY_COLUMNS, "action", "blocked", *version_columns)


def promote_if_no_new_rejections(
    history_df: DataFrame,
    source_env: str,
    target_env: str,
    tables: Mapping[str, DataFrame],
    target_table: RuleTable,
) -> DataFrame:
    """Run both environments' error rules on each rule set's table, and promote the sets with no newly rejected rows.

    Returns one row per rule set with the source and target rejection counts and the ``decision``.
    Blocked sets are left unchanged in ``target_table``.
    """
    spark = history_df.sparkSession
    rule_sets = list(tables)
    source_rules, target_rules = map_concurrently(
        spark,
        lambda env: load_rules(history_df, env, rule_sets),
        (source_env, target_env),
    )
    impacts = map_concurrently(
        spark,
        lambda name: _measure_promotion_impact(
            name, tables[name], source_rules[name], target_rules[name]
        ),
        rule_sets,
    )

    promoted_sets = [
        impact["rule_set"] for impact in impacts if impact["decision"] == PROMOTE
    ]
    target_table.replace_sets(
        get_active_rules(history_df, source_env, promoted_sets), promoted_sets
    )
    return create_local_df(spark, impacts, _IMPACT_SCHEMA)


def merge_rule_set(
    table: RuleTable, rule_set: str, checks: Iterable[Declaration]
) -> DataFrame:
    """Upsert named rules into a rule set, replacing existing rules with the same name.

    Returns all rules in the table after the merge, each with its ``action``: inserted, replaced or kept.
    """
    updates_df = rules_to_df(
        table.spark, require_unique_names(checks), rule_set
    ).select(*_KEY_COLUMNS, struct(*_CONTENT_COLUMNS).alias("new"))
    table.create()
    existing_df = table.frame(rule_set).select(
        *_KEY_COLUMNS, struct(*_CONTENT_COLUMNS).alias("old")
    )
    action = when(col("old").isNull(), "inserted").when(
        col("new").isNotNull(), "replaced"
    )
    merged_df = materialize(
        updates_df.join(existing_df, _KEY_COLUMNS, "full").select(
            *_KEY_COLUMNS, coalesce("new", "old").alias("rule"), action.alias("action")
        )
    )
    table.replace_sets(merged_df.select(*_KEY_COLUMNS, "rule.*"), [rule_set])
    return (
        table.frame()
        .join(merged_df.select(*_KEY_COLUMNS, "action"), _KEY_COLUMNS, "left")
        .fillna({"action": "kept"})
    )


def _measure_promotion_impact(
    rule_set: str,
    df: DataFrame,
    source_rules: Sequence[StoredRule],
    target_rules: Sequence[StoredRule],
) -> dict[str, object]:
    """Count the rows rejected by the source and target rules in a single pass. Shared rules are evaluated once."""
    source_error_rules, target_error_rules = (
        [rule for rule in get_runnable_rules(env_rules) if rule.criticality == ERROR]
        for env_rules in (source_rules, target_rules)
    )

    def count_rejections(rules: list[Rule]) -> dict[str, int]:
        evaluated_df, verdicts = evaluate(df, rules)

        def is_rejected_by(env_rules: list[Rule]) -> Column:
            return any_of(
                verdict.failed for verdict in verdicts if verdict.rule in env_rules
            )

        rejected_by_source = is_rejected_by(source_error_rules)
        rejected_by_target = is_rejected_by(target_error_rules)
        totals_df = evaluated_df.agg(
            count("*").alias("input_rows"),
            count_if(rejected_by_target).alias("target_rejected"),
            count_if(rejected_by_source).alias("source_rejected"),
            count_if(rejected_by_source & ~rejected_by_target).alias("newly_rejected"),
            count_if(rejected_by_target & ~rejected_by_source).alias("newly_accepted"),
        )
        return totals_df.first().asDict()

    counts, _ = run_with_usable_rules(
        df,
        [
            *source_error_rules,
            *(rule for rule in target_error_rules if rule not in source_error_rules),
        ],
        count_rejections,
    )
    return {
        "rule_set": rule_set,
        **counts,
        "decision": BLOCK if counts["newly_rejected"] else PROMOTE,
    }
