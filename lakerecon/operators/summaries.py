"""Summary counts and status messages for a sync run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerecon.model import ADD, REMOVE, TABLE_KEY, UNSET, UPDATE
from lakerecon.operators.pages import COMPLETE
from lakerecon.operators.registry import has_action
from lakerecon.operators.scopes import INVALID_SCOPE
from lakerecon.operators.tags import is_set, is_write
from lakerecon.scaling.keyed import union_by_name

CHANGE_COUNTS = ["added", "updated", "removed", "tags_synced", "total_changes"]


def count_per_schema(scopes: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add one column per named DataFrame, holding its row count for each scope's schema."""
    flagged_dfs = [
        df.select("schema_name", F.lit(True).alias(name)) for name, df in tables.items()
    ]
    count_exprs = [F.count(name).alias(name) for name in tables]
    counts = union_by_name(*flagged_dfs).groupBy("schema_name").agg(*count_exprs)
    with_counts = scopes.join(counts, "schema_name", "left")
    return with_counts.select(
        *scopes.columns, *[F.zeroifnull(name).alias(name) for name in tables]
    )


def build_sync_summary(
    scopes: DataFrame, table_changes: DataFrame, tag_changes: DataFrame
) -> DataFrame:
    """Add the ``CHANGE_COUNTS`` columns to each scope.

    ``tags_synced`` counts attempted tag writes and is not included in ``total_changes``.
    """
    with_counts = count_per_schema(
        scopes,
        added=table_changes.filter(has_action(ADD)),
        updated=table_changes.filter(has_action(UPDATE)),
        removed=table_changes.filter(has_action(REMOVE)),
        tags_synced=tag_changes.filter(is_write()),
    )
    return with_counts.withColumn(
        "total_changes", F.col("added") + F.col("updated") + F.col("removed")
    )


def compute_run_status(
    scopes: DataFrame, listings: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Derive each scope's run status from the statuses of the snapshots its sync mode requires."""
    listing_status = F.col("listing_status")
    fetch_status = F.col("fetch_status")
    status = (
        F.when(F.coalesce(listing_status, fetch_status) == INVALID_SCOPE, INVALID_SCOPE)
        .when(listing_status != COMPLETE, "listing_failed")
        .when(fetch_status != COMPLETE, "tags_skipped")
        .otherwise("ok")
    )
    for snapshots, status_column in (
        (listings, "listing_status"),
        (fetches, "fetch_status"),
    ):
        statuses = snapshots.select("cluster_id", F.col("status").alias(status_column))
        scopes = scopes.join(statuses, "cluster_id", "left")
    return scopes.select(
        "cluster_id", "schema_name", "sync_mode", status.alias("status")
    )


def build_tag_change_summary(tables: DataFrame, tag_changes: DataFrame) -> DataFrame:
    """Count the tags to set and remove for each table, and add a summary message."""

    def format_count(count_column: str, label: str) -> Column:
        return F.when(
            F.col(count_column) > 0, F.format_string(f"%d {label}", count_column)
        )

    counts = tag_changes.groupBy(*TABLE_KEY).agg(
        F.count_if(is_set()).alias("tags_set"),
        F.count_if(has_action(UNSET)).alias("tags_removed"),
    )
    message = F.when(
        F.col("tags_set") + F.col("tags_removed") == 0, "tags up to date"
    ).otherwise(
        F.concat_ws(
            ", ",
            format_count("tags_set", "added/updated"),
            format_count("tags_removed", "removed"),
        )
    )
    with_counts = tables.select(*TABLE_KEY).join(counts, TABLE_KEY, "left").fillna(0)
    return with_counts.withColumn("message", message)


def count_owned_and_foreign(tables: DataFrame, marked_tags: DataFrame) -> DataFrame:
    """Add ``owned_tags`` and ``foreign_tags`` counts to each table."""
    counts = marked_tags.groupBy(*TABLE_KEY).agg(
        F.count_if("owned").alias("owned_tags"),
        F.count_if(~F.col("owned")).alias("foreign_tags"),
    )
    return tables.join(counts, TABLE_KEY, "left").fillna(
        {"owned_tags": 0, "foreign_tags": 0}
    )
