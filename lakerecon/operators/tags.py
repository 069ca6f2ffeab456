"""Tag sync: a three-way diff of desired tags, current tags and owned keys.

A key is *owned* if an earlier run set it, and only owned keys are ever removed. All other tags
are *foreign* and are preserved unless the source later defines the same key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerecon.functions.tag_text import collect_sorted_tags
from lakerecon.model import (
    ADD,
    ADOPT,
    FORGET,
    PRESERVE,
    TABLE_KEY,
    TABLES_AND_TAGS_MODE,
    TAG_KEY,
    TAGS_MODE,
    UNCHANGED,
    UNSET,
    UPDATE,
)
from lakerecon.operators.entities import get_topic_tags
from lakerecon.operators.registry import has_action, get_registered_tables
from lakerecon.operators.scopes import with_scope
from lakerecon.scaling.joins import skew_safe_join, matching, not_matching
from lakerecon.scaling.keyed import DELETED_COLUMN, keep_last, union_by_name


def is_set() -> Column:
    """Return whether a tag change sets a value."""
    return has_action(ADD, UPDATE)


def is_write() -> Column:
    """Return whether a tag change sets or removes a value."""
    return has_action(ADD, UPDATE, UNSET)


def stored_value() -> Column:
    """Return the stored ``tag_value`` for comparison and display, with null as an empty string."""
    return F.coalesce("tag_value", F.lit(""))


def get_tag_sync_tables(
    fetched_scopes: DataFrame,
    registry: DataFrame,
    desired_tables: DataFrame | None = None,
) -> DataFrame:
    """Return the tables eligible for tag sync, given the scopes with a complete tag fetch.

    These are the registered tables of tags-only scopes, and the desired tables of scopes that
    sync both tables and tags.
    """

    def filter_by_mode(mode: str) -> DataFrame:
        return fetched_scopes.filter(F.col("sync_mode") == mode)

    scope_columns = ["cluster_id", "sync_mode", "snapshot_id"]
    tables = get_registered_tables(registry, filter_by_mode(TAGS_MODE), *scope_columns)
    if desired_tables is not None:
        desired = desired_tables.select(*TABLE_KEY)
        tables = union_by_name(
            tables,
            with_scope(desired, filter_by_mode(TABLES_AND_TAGS_MODE), *scope_columns),
        )
    return tables.select(*TABLE_KEY, *scope_columns)


def get_current_tags(tags: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the stored tags of the given tables."""
    return matching(
        tags.select(*TAG_KEY, stored_value().alias("tag_value")), tables, TABLE_KEY
    )


def get_desired_tags(entities: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the given tables' desired tags, from the scoped entities of one fetch per cluster."""
    desired = get_topic_tags(entities, TABLE_KEY).join(tables, TABLE_KEY, "left_semi")
    return desired.select(*TABLE_KEY, F.inline("tags"))


def attach_tags(tables: DataFrame, tags: DataFrame) -> DataFrame:
    """Add ``tags``: each table's array of ``(key, value)``, sorted by key and never null."""
    tags_by_table = tags.groupBy(*TABLE_KEY).agg(
        collect_sorted_tags(value=stored_value()).alias("tags")
    )
    return tables.join(tags_by_table, TABLE_KEY, "left").withColumn(
        "tags", F.coalesce("tags", F.array())
    )


def mark_owned(tags: DataFrame, ownership: DataFrame) -> DataFrame:
    """Add an ``owned`` flag indicating whether the tag's key is owned on its table."""
    owned = ownership.select(*TAG_KEY, F.lit(True).alias("owned"))
    return tags.join(owned, TAG_KEY, "left").fillna({"owned": False})


def find_tags_to_set(desired: DataFrame, tags: DataFrame) -> DataFrame:
    """Return desired tags that are missing or have a different value, regardless of ownership."""
    stored = tags.select(*TAG_KEY, stored_value().alias("tag_value"))
    return desired.join(stored, [*TAG_KEY, "tag_value"], "left_anti")


def diff_tags(desired: DataFrame, current: DataFrame, owned: DataFrame) -> DataFrame:
    """Assign an action to every key in any of the three inputs, which must cover the same tables.

    ======= =========== ====== =========
    desired current     owned  action
    ======= =========== ====== =========
    yes     no          either add
    yes     other value either update
    yes     same value  yes    unchanged
    yes     same value  no     adopt
    no      yes         yes    unset
    no      yes         no     preserve
    no      no          yes    forget
    ======= =========== ====== =========
    """
    # A union and aggregation needs one shuffle, whereas two full outer joins would need four.
    merged = (
        union_by_name(
            current.select(*TAG_KEY, F.col("tag_value").alias("old_value")),
            desired.select(*TAG_KEY, F.col("tag_value").alias("new_value")),
            owned.select(*TAG_KEY, F.lit(True).alias("owned")),
        )
        .groupBy(*TAG_KEY)
        .agg(
            F.max("old_value").alias("old_value"),
            F.max("new_value").alias("new_value"),
            (F.count("owned") > 0).alias("owned"),
        )
    )
    old = F.col("old_value")
    new = F.col("new_value")
    is_owned = F.col("owned")
    action_if_desired = (
        F.when(old.isNull(), ADD)
        .when(old != new, UPDATE)
        .when(is_owned, UNCHANGED)
        .otherwise(ADOPT)
    )
    action_if_not_desired = (
        F.when(old.isNull(), FORGET).when(is_owned, UNSET).otherwise(PRESERVE)
    )
    action = F.when(new.isNotNull(), action_if_desired).otherwise(action_if_not_desired)
    return merged.select(*TAG_KEY, action.alias("action"), old, new, is_owned)


def to_tag_additions(tags: DataFrame) -> DataFrame:
    """Convert tags to ``add`` changes, for tables that do not have them yet."""
    return tags.select(
        *TAG_KEY, F.lit(ADD).alias("action"), stored_value().alias("new_value")
    )


def with_outcomes(
    changes: DataFrame, outcomes: DataFrame, attempt: int = 1
) -> DataFrame:
    """Add ``refused`` and ``error_text`` from the catalog's responses to the given attempt.

    A table's tags are set in one write and removed in another. Each write is atomic.
    """
    set_failed, unset_failed = (
        F.col(flag).eqNullSafe(False) for flag in ("set_ok", "unset_ok")
    )
    failures = outcomes.filter(
        (F.col("attempt_no") == attempt) & (set_failed | unset_failed)
    )
    is_rejected = (is_set() & set_failed) | (has_action(UNSET) & unset_failed)
    return skew_safe_join(changes, failures.distinct(), TABLE_KEY, "left").select(
        *changes.columns,
        is_rejected.alias("refused"),
        F.when(is_rejected, F.col("error_text")).alias("error_text"),
    )


def mark_all_accepted(changes: DataFrame) -> DataFrame:
    """Mark every change as accepted. Replaces ``with_outcomes`` if the catalog never rejects writes."""
    return changes.withColumn("refused", F.lit(False))


def build_tag_edits(attempted: DataFrame) -> DataFrame:
    """Convert the accepted writes from ``with_outcomes`` to tag table upserts and deletes."""
    return attempted.filter(is_write() & ~F.col("refused")).select(
        *TAG_KEY,
        F.col("new_value").alias("tag_value"),
        has_action(UNSET).alias(DELETED_COLUMN),
    )


def with_next_ownership(attempted: DataFrame) -> DataFrame:
    """Add ``owned_after`` to the ``with_outcomes`` rows of the tables whose ownership may change.

    A table's owned keys become its desired keys plus those whose removal was rejected, so the next
    run retries the removal. If setting its tags was rejected, its owned keys are unchanged.
    """
    set_failed_tables = (
        attempted.filter(is_set() & F.col("refused")).select(*TABLE_KEY).distinct()
    )
    owned_after = F.col("new_value").isNotNull() | F.col("refused")
    keys = attempted.select(*TAG_KEY, "owned", owned_after.alias("owned_after"))
    return not_matching(keys, set_failed_tables, TABLE_KEY)


def build_ownership_edits(attempted: DataFrame) -> DataFrame:
    """Build ownership table upserts for newly owned keys and deletes for released keys."""
    changed = with_next_ownership(attempted).filter(
        F.col("owned") != F.col("owned_after")
    )
    return changed.select(*TAG_KEY, F.col("owned").alias(DELETED_COLUMN))


def find_foreign_tag_losses(
    changes: DataFrame, removed_table_tags: DataFrame
) -> DataFrame:
    """Return the foreign tags that a run overwrites, adopts, or drops along with their table.

    ``removed_table_tags`` holds the current tags of the tables to remove, flagged by ``mark_owned``.
    """
    overwritten_or_adopted = changes.filter(has_action(UPDATE, ADOPT)).withColumn(
        "effect", F.when(has_action(UPDATE), "overwritten").otherwise("adopted")
    )
    dropped = removed_table_tags.withColumns(
        {"effect": F.lit("dropped"), "old_value": stored_value()}
    )
    return (
        union_by_name(overwritten_or_adopted, dropped)
        .filter(~F.col("owned"))
        .select(*TAG_KEY, "effect", "old_value", "new_value")
    )


def carry_over_foreign_tags(
    renames: DataFrame, foreign_tags: DataFrame, reserved_keys: DataFrame
) -> DataFrame:
    """Return the foreign tags of renamed tables under the new table name, with ``renamed_from``.

    Skips ``reserved_keys``, the keys that the new table already has or is about to receive. If
    several old tables supply the same key, the one whose name sorts last takes precedence.
    """
    migrated_tags = skew_safe_join(foreign_tags, renames, TABLE_KEY).select(
        "schema_name",
        F.col("renamed_to").alias("table_name"),
        "tag_key",
        stored_value().alias("tag_value"),
        F.col("table_name").alias("renamed_from"),
    )
    return keep_last(migrated_tags, TAG_KEY, ["renamed_from"]).join(
        reserved_keys, TAG_KEY, "left_anti"
    )
