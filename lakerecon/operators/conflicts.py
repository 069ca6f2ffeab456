"""Checks that explain removals and detect name conflicts before table changes are applied."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lakerecon.functions.names import fold_case
from lakerecon.model import ADD, LISTING_ORDER, REMOVE, TABLE_KEY
from lakerecon.operators.registry import has_action, is_external
from lakerecon.operators.topics import is_eligible
from lakerecon.scaling.joins import skew_safe_join
from lakerecon.scaling.keyed import union_by_name
from lakerecon.sources.scratch import materialize


def detect_renamed_tables(
    table_changes: DataFrame, current_entries: DataFrame
) -> DataFrame:
    """Match removed tables that are no longer listed to added tables at the same location.

    ``current_entries`` holds the listing entries that produced the changes, with the scope's
    ``schema_name``. If several added tables share a location, ``renamed_to`` is the smallest name.
    """
    rename_targets = (
        table_changes.filter(has_action(ADD))
        .groupBy("schema_name", F.col("new_location").alias("old_location"))
        .agg(F.min("table_name").alias("renamed_to"))
    )
    removed_tables = table_changes.filter(has_action(REMOVE)).select(
        *TABLE_KEY, "old_location"
    )
    return (
        skew_safe_join(removed_tables, rename_targets, ["schema_name", "old_location"])
        .join(_get_latest_rejections(current_entries), TABLE_KEY, "left_anti")
        .drop("old_location")
    )


def _group_by_table(entries: DataFrame) -> GroupedData:
    return entries.groupBy("schema_name", F.col("topic_name").alias("table_name"))


def _get_latest_rejections(validated_entries: DataFrame) -> DataFrame:
    last_reason = F.max_by("reject_reason", F.struct(*LISTING_ORDER))
    return _group_by_table(validated_entries.filter(~is_eligible())).agg(
        last_reason.alias("reject_reason")
    )


def explain_removals(
    table_changes: DataFrame, current_entries: DataFrame, history: DataFrame
) -> DataFrame:
    """Report the cause of each table removal and the fraction of its schema's tables removed.

    ``current_entries`` holds the validated listing entries that produced the changes, and
    ``history`` holds those of all complete listings. Both include the scope's ``schema_name``.
    """
    last_eligible = _group_by_table(history.filter(is_eligible())).agg(
        F.max("snapshot_id").alias("last_eligible_snapshot")
    )
    removal_ratios = (
        table_changes.filter(~has_action(ADD))
        .groupBy("schema_name")
        .agg((F.count_if(has_action(REMOVE)) / F.count("*")).alias("removed_share"))
    )
    unlisted_cause = F.when(F.col("renamed_to").isNotNull(), "renamed").otherwise(
        "not_listed"
    )
    return (
        skew_safe_join(
            table_changes.filter(has_action(REMOVE)).select(*TABLE_KEY),
            removal_ratios,
            ["schema_name"],
        )
        .join(detect_renamed_tables(table_changes, current_entries), TABLE_KEY, "left")
        .join(_get_latest_rejections(current_entries), TABLE_KEY, "left")
        .join(last_eligible, TABLE_KEY, "left")
        .select(
            *TABLE_KEY,
            F.coalesce("reject_reason", unlisted_cause).alias("cause"),
            "renamed_to",
            "last_eligible_snapshot",
            "removed_share",
        )
    )


def find_name_conflicts(desired_tables: DataFrame, registry: DataFrame) -> DataFrame:
    """Find desired tables whose name is used by a non-external table or has a case collision.

    A case collision is a group of names in one schema that differ only in case. Each group is
    aggregated to its size and its two smallest names to avoid generating every pair.
    """
    collision_key = ["schema_name", "folded_name"]
    names = materialize(
        union_by_name(
            desired_tables.select(*TABLE_KEY, F.lit(True).alias("is_desired")),
            registry.select(
                *TABLE_KEY, F.when(~is_external(), F.col("table_type")).alias("held_by")
            ),
        )
        .groupBy(*TABLE_KEY)
        .agg(F.max("is_desired").alias("is_desired"), F.max("held_by").alias("held_by"))
        .withColumn("folded_name", fold_case("table_name"))
    )
    collision_stats = (
        names.groupBy(*collision_key)
        .agg(
            (F.count("*") - 1).alias("twin_count"),
            F.min("table_name").alias("first_name"),
        )
        .filter("twin_count > 0")
    )
    collision_groups = (
        skew_safe_join(
            names.select(*collision_key, "table_name"), collision_stats, collision_key
        )
        .filter(F.col("table_name") != F.col("first_name"))
        .groupBy(*collision_stats.columns)
        .agg(F.min("table_name").alias("second_name"))
    )
    first_conflicting_name = F.coalesce(
        F.nullif("first_name", "table_name"), "second_name"
    )
    return (
        skew_safe_join(
            names.filter("is_desired"), collision_groups, collision_key, "left"
        )
        .filter(F.col("held_by").isNotNull() | F.col("twin_count").isNotNull())
        .select(
            *TABLE_KEY,
            "held_by",
            F.zeroifnull("twin_count").alias("twin_count"),
            first_conflicting_name.alias("first_twin"),
        )
    )
