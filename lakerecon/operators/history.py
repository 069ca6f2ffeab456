"""Derive validity intervals, outages and rename lineage from retained snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakerecon.functions.locations import has_lake_scheme, strip_trailing_slashes
from lakerecon.model import (
    ADD,
    LISTING_ORDER,
    REMOVE,
    SNAPSHOT_KEY,
    TABLE_KEY,
    TAG_KEY,
    TOPIC_KEY,
    UPDATE,
)
from lakerecon.operators.entities import get_topic_tags
from lakerecon.operators.pages import is_complete
from lakerecon.operators.topics import is_eligible
from lakerecon.scaling.components import connected_components
from lakerecon.scaling.joins import skew_safe_join
from lakerecon.scaling.keyed import keep_last, union_by_name
from lakerecon.scaling.ordered import (
    agg_following,
    agg_preceding,
    next_row,
    with_running_values,
)
from lakerecon.sources.scratch import materialize

_SNAPSHOT_TIME_COLUMNS = ["snapshot_id", "fetched_at"]
_SEQUENCE_COLUMNS = ["fetched_at", "next"]


def sequence_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each complete snapshot with ``fetched_at`` and its cluster's ``next`` complete snapshot."""
    return with_running_values(
        snapshots.filter(is_complete()).select("cluster_id", *_SNAPSHOT_TIME_COLUMNS),
        ["cluster_id"],
        ["snapshot_id"],
        next=next_row(*_SNAPSHOT_TIME_COLUMNS),
    )


def detect_value_changes(
    observations: DataFrame,
    snapshots: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Detect changes to each key's value between consecutive complete snapshots.

    ``observations`` has one row per key and snapshot in which the key has a value. The result has
    the key columns and ``snapshot_id, fetched_at, old_value, new_value``. Absent values are null.

    The join with ``sequence_snapshots`` is skipped if its columns are already present. Each window
    partition holds at most one row per retained snapshot of its cluster, regardless of cluster size.
    """
    if not _get_sequence_columns(observations):
        observations = skew_safe_join(
            observations, sequence_snapshots(snapshots), SNAPSHOT_KEY
        )
    window = Window.partitionBy(*key_cols).orderBy("snapshot_id")
    was_present = F.lag("next.snapshot_id").over(window) == F.col("snapshot_id")
    is_absent_from_next = (
        ~F.lead("snapshot_id").over(window).eqNullSafe(F.col("next.snapshot_id"))
    )
    compared = observations.withColumns(
        {
            "earlier": F.when(was_present, F.lag(value_col).over(window)),
            "vanishes": is_absent_from_next,
        }
    )

    def build_change(snapshot_cols: Sequence[str], old: Column, new: Column) -> Column:
        return F.struct(*snapshot_cols, old.alias("old_value"), new.alias("new_value"))

    upsert = build_change(_SNAPSHOT_TIME_COLUMNS, F.col("earlier"), F.col(value_col))
    deletion = build_change(
        [f"next.{name}" for name in _SNAPSHOT_TIME_COLUMNS],
        F.col(value_col),
        F.lit(None),
    )
    changes = F.array(upsert, F.when(F.col("vanishes"), deletion))
    return compared.select(*key_cols, F.inline(changes)).filter(_has_changed())


def _get_sequence_columns(df: DataFrame) -> list[str]:
    """Return the columns from ``sequence_snapshots`` if ``df`` has them all, or an empty list."""
    return _SEQUENCE_COLUMNS if set(_SEQUENCE_COLUMNS) <= set(df.columns) else []


def _has_changed() -> Column:
    return ~F.col("old_value").eqNullSafe(F.col("new_value"))


def build_validity_intervals(
    changes: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Convert the output of ``detect_value_changes`` to SCD Type 2 validity intervals per key."""
    changes_with_next = with_running_values(
        changes.withColumn("was_present", F.col("old_value").isNotNull()).drop(
            "old_value"
        ),
        key_cols,
        ["snapshot_id"],
        next=next_row(
            *_SNAPSHOT_TIME_COLUMNS, F.col("new_value").isNotNull().alias("is_present")
        ),
    )
    has_next_value = F.col("next.is_present")
    return changes_with_next.filter(F.col("new_value").isNotNull()).select(
        *key_cols,
        F.col("snapshot_id").alias("from_snapshot"),
        F.col("next.snapshot_id").alias("to_snapshot"),
        F.col("new_value").alias(value_col),
        F.col("fetched_at").alias("valid_from"),
        F.col("next.fetched_at").alias("valid_to"),
        F.when(F.col("was_present"), UPDATE).otherwise(ADD).alias("opened_by"),
        F.when(has_next_value, UPDATE).when(~has_next_value, REMOVE).alias("closed_by"),
    )


def build_table_history(
    validated_entries: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Build the intervals during which each topic was eligible as a table, with its location."""
    dedup_key = [*SNAPSHOT_KEY, "topic_name"]
    eligible_entries = validated_entries.filter(is_eligible()).select(
        *dedup_key, *LISTING_ORDER, "location"
    )
    observations = keep_last(eligible_entries, dedup_key, LISTING_ORDER).drop(
        *LISTING_ORDER
    )
    return build_validity_intervals(
        detect_value_changes(observations, snapshots, TOPIC_KEY, "location"),
        TOPIC_KEY,
        "location",
    )


def get_tag_observations(entities: DataFrame) -> DataFrame:
    """Return the ``tags`` array per snapshot and topic, given the scoped entities of all fetches."""
    return get_topic_tags(
        entities, [*SNAPSHOT_KEY, *TABLE_KEY, *_get_sequence_columns(entities)]
    )


def detect_tag_value_changes(
    observations: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Detect value changes for each tag in the output of ``get_tag_observations``.

    Most topics' tags do not change between fetches, so whole tag arrays are compared first and
    only those that differ are exploded.
    """
    topic_key = ["cluster_id", *TABLE_KEY]
    array_changes = detect_value_changes(
        observations.filter(F.array_size("tags") > 0), snapshots, topic_key, "tags"
    )
    value_cols = ["old_value", "new_value"]
    values_by_key = F.map_zip_with(
        *[F.map_from_entries(F.coalesce(name, F.array())) for name in value_cols],
        lambda _, old, new: F.struct(old.alias("old_value"), new.alias("new_value")),
    )
    return (
        array_changes.select(
            *topic_key,
            *_SNAPSHOT_TIME_COLUMNS,
            F.explode(values_by_key).alias("tag_key", "values"),
        )
        .select(*topic_key, "tag_key", *_SNAPSHOT_TIME_COLUMNS, "values.*")
        .filter(_has_changed())
    )


def build_tag_history(entities: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build validity intervals for each tag's source values."""
    changes = detect_tag_value_changes(get_tag_observations(entities), snapshots).drop(
        "cluster_id"
    )
    # Range partitioning reads its input twice. Materialize to avoid refetching and recomparing tags.
    return build_validity_intervals(materialize(changes), TAG_KEY, "tag_value").drop(
        "opened_by", "closed_by"
    )


def find_fetch_outages(snapshots: DataFrame) -> DataFrame:
    """Return one row per run of consecutive failed snapshots for each ``service`` and cluster."""
    partition_cols = ["service", "cluster_id"]
    complete_snapshot = F.when(is_complete(), F.struct(*_SNAPSHOT_TIME_COLUMNS))
    timeline = with_running_values(
        snapshots,
        partition_cols,
        ["snapshot_id"],
        last_good=agg_preceding(F.max, complete_snapshot),
        next_good=agg_following(F.min, complete_snapshot),
    )
    return (
        timeline.filter(~is_complete())
        .groupBy(*partition_cols, "last_good", "next_good")
        .agg(
            F.min("snapshot_id").alias("first_snapshot"),
            F.min_by("status", "snapshot_id").alias("first_status"),
            F.min_by("fetched_at", "snapshot_id").alias("started_at"),
            F.count("*").alias("failed_snapshots"),
            F.col("last_good.fetched_at").alias("last_good_at"),
            F.col("next_good.fetched_at").alias("recovered_at"),
        )
        .drop("last_good", "next_good")
    )


def build_lineage_groups(
    validated_entries: DataFrame, registered_tables: DataFrame
) -> DataFrame:
    """Group tables into connected components by their current and historical locations.

    A rename preserves the location and a move preserves the name, so each group represents one
    logical dataset. Each group is named after its smallest table key.
    """
    listed_tables = validated_entries.filter(is_eligible()).withColumnRenamed(
        "topic_name", "table_name"
    )
    table_locations = materialize(
        union_by_name(
            listed_tables, registered_tables.filter(has_lake_scheme("location"))
        )
        .select(
            F.struct(*TABLE_KEY).alias("node"),
            strip_trailing_slashes("location").alias("location"),
        )
        .distinct()
    )
    # Link each table to its location's representative (smallest table key) to avoid all-pairs edges.
    representatives = table_locations.groupBy("location").agg(
        F.min("node").alias("neighbour")
    )
    edges = materialize(
        skew_safe_join(table_locations, representatives, ["location"]).drop("location")
    )
    # Count each location only for its representative so that group totals do not double count.
    is_representative = F.col("node") == F.col("neighbour")
    tables = edges.groupBy("node").agg(F.count_if(is_representative).alias("anchored"))
    members = materialize(
        tables.join(connected_components(edges), "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    groups = members.groupBy("root").agg(
        F.count("*").alias("group_size"), F.sum("anchored").alias("location_count")
    )
    return skew_safe_join(members, groups, ["root"]).select(
        "node.*",
        F.col("root.schema_name").alias("group_schema"),
        F.col("root.table_name").alias("group_table"),
        "group_size",
        "location_count",
    )
