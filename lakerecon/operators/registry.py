"""Table sync: diff the desired tables against the registry and merge the changes into it.

Desired tables may come from any source. They require ``schema_name, table_name, location,
table_format`` and one row per table key. ``table_columns`` is optional.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerecon.functions.names import is_safe_name
from lakerecon.model import ADD, EXTERNAL, REMOVE, TABLE_KEY, UNCHANGED, UPDATE
from lakerecon.operators.scopes import with_scope
from lakerecon.scaling.joins import matching, not_matching
from lakerecon.scaling.keyed import DELETED_COLUMN, apply_edits, union_by_name
from lakerecon.sources.inputs import COLUMN_LIST_TYPE


def is_external() -> Column:
    """Return whether a registry row is an external table."""
    return F.col("table_type") == EXTERNAL


def has_action(*actions: str) -> Column:
    """Return whether a table or tag change has one of the given actions."""
    return F.col("action").isin(*actions)


def _has_safe_names() -> Column:
    return is_safe_name("schema_name") & is_safe_name("table_name")


def get_registered_tables(
    registry: DataFrame, scopes: DataFrame, *scope_columns: str
) -> DataFrame:
    """Return the tables eligible for sync: external, safely named and in a scope's schema.

    Adds the ``location`` that an earlier run stored in the table comment, and any ``scope_columns``.
    """
    tables = registry.filter(is_external() & _has_safe_names())
    with_location = tables.withColumn(
        "location", F.coalesce("table_comment", F.lit(""))
    )
    return with_scope(with_location, scopes, *scope_columns)


def find_unsafely_named_tables(registry: DataFrame, scopes: DataFrame) -> DataFrame:
    """Return in-scope external tables that syncs skip because their names are unsafe in SQL."""
    tables = registry.filter(is_external() & ~_has_safe_names()).select(
        *TABLE_KEY, "table_comment"
    )
    return matching(tables, scopes, ["schema_name"])


def with_column_names(registry: DataFrame) -> DataFrame:
    """Return the tables with at least one column name, listing their column names in ``names``.

    The result is repartitioned by table key. This suits the join to tags and balances the work by
    uncompressed size: column names compress so well that one file split can hold very many.
    """
    tables = registry.select(
        *TABLE_KEY, F.array_compact("table_columns.name").alias("names")
    )
    return tables.filter(F.array_size("names") > 0).repartition(*TABLE_KEY)


def compare_keys(source: DataFrame, target: DataFrame) -> DataFrame:
    """Label each distinct table key ``source_only``, ``target_only`` or ``shared``."""
    keys = union_by_name(
        source.select(*TABLE_KEY, F.lit(True).alias("in_source")),
        target.select(*TABLE_KEY, F.lit(False).alias("in_source")),
    )
    side = (
        F.when(F.bool_and("in_source"), "source_only")
        .when(F.bool_or("in_source"), "shared")
        .otherwise("target_only")
    )
    return keys.dropna(subset=TABLE_KEY).groupBy(*TABLE_KEY).agg(side.alias("side"))


def _null_column_list() -> Column:
    return F.lit(None).cast(COLUMN_LIST_TYPE)


def _join_desired_and_registered(
    desired: DataFrame, registered: DataFrame, how: str
) -> DataFrame:
    """Join desired and registered tables, adding ``location_changed`` and ``columns_changed``."""

    def coalesce_to_empty(column: str) -> Column:
        return F.coalesce(column, F.array().cast(COLUMN_LIST_TYPE))

    # If the source provides no columns, the catalog infers them, so schema drift does not apply.
    if "table_columns" in desired.columns:
        columns_changed = coalesce_to_empty("table_columns") != coalesce_to_empty(
            "old_columns"
        )
    else:
        desired = desired.withColumn("table_columns", _null_column_list())
        columns_changed = F.lit(False)

    new = desired.select(
        *TABLE_KEY,
        F.coalesce("location", F.lit("")).alias("new_location"),
        "table_format",
        "table_columns",
    )
    old = registered.select(
        *TABLE_KEY,
        F.col("location").alias("old_location"),
        F.col("table_columns").alias("old_columns"),
    )
    return new.join(old, TABLE_KEY, how).withColumns(
        {
            "location_changed": F.col("old_location") != F.col("new_location"),
            "columns_changed": columns_changed,
        }
    )


def _has_drifted() -> Column:
    return F.col("location_changed") | F.col("columns_changed")


def detect_drift(desired: DataFrame, registered: DataFrame) -> DataFrame:
    """Return the tables present in both inputs whose location or ordered column list differs."""
    return (
        _join_desired_and_registered(desired, registered, "inner")
        .filter(_has_drifted())
        .select(
            *TABLE_KEY,
            "location_changed",
            "columns_changed",
            "old_location",
            "new_location",
        )
    )


def diff_tables(desired: DataFrame, registered: DataFrame) -> DataFrame:
    """Label every table in either input ``add``, ``update``, ``remove`` or ``unchanged``.

    Any table missing from ``desired`` is marked for removal, so ``registered`` must be limited to
    the schemas whose source was read in full.
    """
    action = (
        F.when(F.col("old_location").isNull(), ADD)
        .when(F.col("new_location").isNull(), REMOVE)
        .when(_has_drifted(), UPDATE)
        .otherwise(UNCHANGED)
    )
    return _join_desired_and_registered(desired, registered, "full").select(
        *TABLE_KEY,
        action.alias("action"),
        "old_location",
        "new_location",
        "table_format",
        "table_columns",
    )


def suppress_removals(changes: DataFrame, schemas: DataFrame) -> DataFrame:
    """Filter out removals in schemas whose tables may come from a source that was not read."""
    suppressed = schemas.select("schema_name", F.lit(REMOVE).alias("action"))
    return not_matching(changes, suppressed, suppressed.columns).select(
        *changes.columns
    )


def to_add_changes(desired: DataFrame) -> DataFrame:
    """Convert desired tables to ``add`` changes, letting the catalog infer their columns."""
    return desired.withColumns(
        {
            "action": F.lit(ADD),
            "new_location": F.col("location"),
            "table_columns": _null_column_list(),
        }
    )


def filter_pending_changes(changes: DataFrame) -> DataFrame:
    """Return the table changes that require a write."""
    return changes.filter(~has_action(UNCHANGED))


def drop_blocked_adds(changes: DataFrame, registry: DataFrame) -> DataFrame:
    """Filter out adds whose table key already exists in the registry."""
    existing = registry.select(*TABLE_KEY, F.lit(ADD).alias("action"))
    return changes.join(existing, [*TABLE_KEY, "action"], "left_anti")


def build_registry_edits(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Convert table changes to registry upserts and deletes.

    An add is skipped if the name already exists, so a managed table or view is never replaced.
    An update re-registers the table.
    """
    return drop_blocked_adds(filter_pending_changes(changes), registry).select(
        *TABLE_KEY,
        F.lit(EXTERNAL).alias("table_type"),
        "table_format",
        F.col("new_location").alias("table_comment"),
        "table_columns",
        F.current_timestamp().alias("created_at"),
        F.current_timestamp().alias("altered_at"),
        has_action(REMOVE).alias(DELETED_COLUMN),
    )


def apply_table_changes(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the full registry with the changes applied. Adds and removals are idempotent."""
    return apply_edits(registry, build_registry_edits(registry, changes), TABLE_KEY)


def with_stored_row(changes: DataFrame, registry: DataFrame) -> DataFrame:
    """Join each change's action to the currently stored ``table_type, location, table_columns``."""
    stored = registry.select(
        *TABLE_KEY,
        "table_type",
        F.col("table_comment").alias("location"),
        "table_columns",
    )
    return changes.select(*TABLE_KEY, "action").join(stored, TABLE_KEY, "left")


def compute_table_outcomes(changes: DataFrame, registry: DataFrame) -> DataFrame:
    """Derive the outcome of each change from the registry written by the run."""
    outcome = (
        F.when(has_action(ADD), F.when(is_external(), "added").otherwise("blocked"))
        .when(has_action(UPDATE), "updated")
        .when(has_action(REMOVE), "removed")
        .otherwise(UNCHANGED)
    )
    return with_stored_row(changes, registry).select(
        *TABLE_KEY, outcome.alias("outcome"), "location"
    )
