"""Scopes: the configuration that maps each cluster to one catalog schema and a sync mode."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerecon.functions.names import is_safe_name
from lakerecon.model import (
    ALL_MODES,
    LISTING_MODES,
    SERVICE_MODES,
    SNAPSHOT_KEY,
    STORAGE_MODE,
    TAGGING_MODES,
    TAGS_MODE,
)
from lakerecon.scaling.joins import skew_safe_join, matching
from lakerecon.scaling.keyed import keep_last, union_by_name

INVALID_SCOPE = "invalid_scope"
NO_PAGES = "no_pages"


def with_snapshot_status(scopes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add ``snapshot_id`` and ``status`` to each scope. Expects at most one snapshot per cluster.

    The status is ``complete`` only if the scope can be synced from that snapshot.
    """
    status = F.when(~is_safe_name("schema_name"), INVALID_SCOPE).otherwise(
        F.coalesce("status", F.lit(NO_PAGES))
    )
    return scopes.join(snapshots, "cluster_id", "left").select(
        *SNAPSHOT_KEY, "schema_name", "sync_mode", status.alias("status")
    )


def with_scope(df: DataFrame, scopes: DataFrame, *columns: str) -> DataFrame:
    """Filter to rows whose schema belongs to a scope, and add that scope's ``columns``.

    Rows are not duplicated even if two scopes are misconfigured with the same schema.
    """
    join_key = ["schema_name"]
    if not columns:
        return matching(df, scopes, join_key)
    lookup = scopes.select(*join_key, *columns, F.col("cluster_id").alias("tie_break"))
    return skew_safe_join(
        df, keep_last(lookup, join_key, ["tie_break"]).drop("tie_break"), join_key
    )


def find_unread_source_scopes(scopes: DataFrame, active_scopes: DataFrame) -> DataFrame:
    """Return the scopes that supply tables to their schema but are not in ``active_scopes``."""
    return scopes.filter(_supplies_tables()).join(
        active_scopes, "cluster_id", "left_anti"
    )


def find_shared_schemas(scopes: DataFrame) -> DataFrame:
    """Return the schemas misconfigured to receive tables from multiple scopes."""
    counts = scopes.filter(_supplies_tables()).groupBy("schema_name").count()
    return counts.filter("count > 1").select("schema_name")


def _supplies_tables() -> Column:
    return F.col("sync_mode").isin([mode for mode in ALL_MODES if mode != TAGS_MODE])


def audit_scopes(
    scopes: DataFrame, topic_pages: DataFrame, tag_pages: DataFrame
) -> DataFrame:
    """Return one row per cluster and configuration ``problem`` that a run would silently ignore."""
    shared_schemas = (
        scopes.groupBy("schema_name")
        .agg(F.count("*").alias("sharers"))
        .filter("sharers > 1")
    )
    pages_by_flag = {"has_listings": topic_pages, "has_fetches": tag_pages}
    page_flags = (
        union_by_name(
            *[
                df.select("cluster_id", F.lit(True).alias(flag))
                for flag, df in pages_by_flag.items()
            ]
        )
        .groupBy("cluster_id")
        .agg(*[F.bool_or(flag).alias(flag) for flag in pages_by_flag])
    )

    def is_missing(column: str, modes: Sequence[str]) -> Column:
        return F.col("sync_mode").isin(*modes) & F.col(column).isNull()

    is_configured = F.col("sync_mode").isNotNull()
    checks = {
        "not_configured": ~is_configured,
        "unknown_mode": ~F.col("sync_mode").isin(ALL_MODES),
        "unsafe_schema_name": is_configured & ~is_safe_name("schema_name"),
        "shared_schema": F.col("sharers").isNotNull(),
        "no_environment": is_missing("environment_id", SERVICE_MODES),
        "no_bucket": is_missing("bucket_uri", [STORAGE_MODE]),
        "no_topic_pages": is_missing("has_listings", LISTING_MODES),
        "no_tag_pages": is_missing("has_fetches", TAGGING_MODES),
    }
    problems = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    return (
        skew_safe_join(scopes, shared_schemas, ["schema_name"], "left")
        .join(page_flags, "cluster_id", "full")
        .select(
            "cluster_id",
            "schema_name",
            "sync_mode",
            F.explode(problems).alias("problem"),
        )
    )
