"""End-to-end sync jobs that persist state to ``state_dir`` (default: ``<output_dir>/state``).

Each run starts from the persisted state. With ``fresh_export`` it reads the landed registry and tag
exports instead, which detects and repairs drift from manual catalog changes. Tag ownership always
comes from the persisted state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerecon.functions import statements
from lakerecon.functions.documents import list_length
from lakerecon.functions.tag_text import format_tags
from lakerecon.model import (
    DEFAULT_CATALOG,
    LISTING_MODES,
    REMOVE,
    TABLE_KEY,
    TABLES_AND_TAGS_MODE,
    TAG_KEY,
    TAGS_MODE,
)
from lakerecon.operators import iceberg, inventory, manifests, registry, summaries, tags
from lakerecon.plans.catalog import REGISTRY, start_run
from lakerecon.plans.descriptors import (
    StoragePlan,
    plan_inventory_changes,
    store_table_changes,
)
from lakerecon.plans.feeds import Services
from lakerecon.plans.sync import SyncPlan, SyncRun, run_all_modes, build_untag_edits
from lakerecon.scaling.joins import matching
from lakerecon.scaling.keyed import to_deletes
from lakerecon.sources.scratch import materialize


def reconcile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    attempt: int = 1,
    fresh_export: bool = False,
) -> DataFrame:
    """Sync every cluster in its configured mode, persist the new state and report each result.

    This is the entry point for scheduled runs. A scope that is invalid or whose service failed is
    reported and skipped without blocking other scopes.
    """
    catalog, output = start_run(spark, input_dir, output_dir, state_dir, fresh_export)
    return run_all_modes(Services(catalog.inputs), catalog, output, attempt)


def sync_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    fresh_export: bool = False,
) -> DataFrame:
    """Register, update and drop external tables to match the topic listings.

    Tags are not synced. Returns the outcome for each desired or registered table.
    """
    catalog, output = start_run(spark, input_dir, output_dir, state_dir, fresh_export)
    run = SyncRun(SyncPlan(Services(catalog.inputs), catalog), with_tags=False)
    run.execute(output)
    return registry.compute_table_outcomes(run.table_changes, catalog.registry)


def sync_tables_and_tags(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    attempt: int = 1,
    fresh_export: bool = False,
) -> DataFrame:
    """Sync the tables in the ``tables_and_tags`` scopes, then their tags and tag ownership.

    Returns the persisted state of each desired table after the sync.
    """
    catalog, output = start_run(spark, input_dir, output_dir, state_dir, fresh_export)
    run = SyncRun(
        SyncPlan(Services(catalog.inputs, [TABLES_AND_TAGS_MODE]), catalog), attempt
    )
    run.execute(output)

    desired_tables = run.table_changes.filter(~registry.has_action(REMOVE))
    tables = registry.with_stored_row(desired_tables, catalog.registry)
    tables = tags.attach_tags(tables, matching(catalog.tags, desired_tables, TABLE_KEY))
    tables = manifests.with_owned_keys(
        tables, matching(catalog.ownership, desired_tables, TABLE_KEY)
    )
    return tables.join(run.plan.tag_tables, TABLE_KEY, "left").select(
        *TABLE_KEY,
        "action",
        "location",
        F.col("snapshot_id").isNotNull().alias("tags_checked"),
        format_tags("tags").alias("tags"),
        F.array_join("keys", ",").alias("owned_keys"),
    )


def sync_tags_only(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    attempt: int = 1,
    fresh_export: bool = False,
) -> DataFrame:
    """Sync tags and maintain manifest files for tables registered by another system.

    Returns each stored tag on those tables, with flags for whether it is owned and whether this
    run wrote it.
    """
    catalog, output = start_run(spark, input_dir, output_dir, state_dir, fresh_export)
    run = SyncRun(SyncPlan(Services(catalog.inputs, [TAGS_MODE]), catalog), attempt)
    run.execute(output)

    tables = registry.get_registered_tables(
        catalog.registry, catalog.inputs.scopes([TAGS_MODE])
    )
    stored_tags = tags.mark_owned(
        tags.get_current_tags(catalog.tags, tables), catalog.ownership
    )
    written_tags = run.tag_changes.filter(tags.is_set() & ~F.col("refused"))
    written_flags = written_tags.select(*TAG_KEY, F.lit(True).alias("written"))
    return stored_tags.join(written_flags, TAG_KEY, "left").fillna({"written": False})


def sync_inventory(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    fresh_export: bool = False,
) -> DataFrame:
    """Sync the ``inventory`` scopes from table descriptors, treating column changes as updates.

    Entries that the catalog would reject are quarantined first. Returns each table's action and
    its stored row.
    """
    catalog, output = start_run(spark, input_dir, output_dir, state_dir, fresh_export)
    changes = materialize(plan_inventory_changes(catalog))
    invalid_entries = inventory.filter_invalid_entries(
        catalog.inputs.read("source_tables")
    )
    store_table_changes(catalog, changes, output, quarantined_entries=invalid_entries)
    column_count = F.when(~registry.has_action(REMOVE), list_length("table_columns"))
    return registry.with_stored_row(changes, catalog.registry).select(
        *TABLE_KEY, "action", "location", column_count.alias("column_count")
    )


def sync_from_storage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    prefix: str = iceberg.DEFAULT_PREFIX,
    fresh_export: bool = False,
) -> DataFrame:
    """Sync the ``storage`` scopes from the Iceberg tables under ``prefix`` in their buckets.

    Returns each table's action with its old and new location.
    """
    catalog, output = start_run(spark, input_dir, output_dir, state_dir, fresh_export)
    plan = StoragePlan(catalog, prefix)
    store_table_changes(catalog, plan.changes, output, skipped_tables=plan.skipped)
    return plan.changes.join(
        plan.desired.select(*TABLE_KEY, "version"), TABLE_KEY, "left"
    ).select(
        *TABLE_KEY,
        "action",
        "old_location",
        "new_location",
        "version",
        F.array_size("table_columns").alias("column_count"),
    )


def offboard_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    catalog_name: str = DEFAULT_CATALOG,
    fresh_export: bool = False,
) -> DataFrame:
    """Deregister every table managed by table sync so that a native integration can take over.

    Foreign tags on the dropped tables are backed up first. Data files are not modified.
    """
    catalog, output = start_run(spark, input_dir, output_dir, state_dir, fresh_export)
    drop_statement = statements.drop_table(statements.qualified_table(catalog_name))
    registered_tables = registry.get_registered_tables(
        catalog.registry, catalog.inputs.scopes(LISTING_MODES)
    )
    script = registered_tables.select(
        *TABLE_KEY, "location", drop_statement.alias("statement")
    )
    tables = output.write("drop_script", script)
    dropped_tags = materialize(
        tags.mark_owned(matching(catalog.tags, tables, TABLE_KEY), catalog.ownership)
    )
    output.write("foreign_tags", dropped_tags.filter(~F.col("owned")).drop("owned"))
    catalog.commit(
        {REGISTRY: to_deletes(registered_tables), **build_untag_edits(catalog, tables)}
    )
    return summaries.count_owned_and_foreign(tables, dropped_tags)
