"""Individual tag sync steps and preflight reports. These jobs do not modify state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerecon.functions.locations import strip_trailing_slashes
from lakerecon.functions.statements import TAGS_AS_PROPERTIES, create_catalog
from lakerecon.functions.tag_text import format_tags
from lakerecon.model import (
    ADD,
    DEFAULT_CATALOG,
    REMOVE,
    SERVICE_MODES,
    TABLE_KEY,
    TAG_KEY,
    TAGGING_MODES,
    UNSET,
    UPDATE,
)
from lakerecon.operators import conflicts, manifests, scripts, summaries, tags
from lakerecon.operators.registry import has_action, drop_blocked_adds
from lakerecon.plans.catalog import OWNERSHIP, TAGS, Catalog
from lakerecon.plans.sync import SyncPlan, SyncRun
from lakerecon.scaling.joins import matching, not_matching
from lakerecon.scaling.keyed import union_by_name
from lakerecon.sources.outputs import RunOutput
from lakerecon.sources.scratch import materialize


def _build_tag_sync_plan(
    spark: SparkSession, input_dir: str, state_dir: str | None
) -> SyncPlan:
    """Build a plan that skips the listings of scopes without tag sync."""
    return SyncPlan.open(spark, input_dir, state_dir, TAGGING_MODES)


def scan_table_tags(
    spark: SparkSession, input_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Read the current tags of all registered tables in bulk."""
    catalog = Catalog.open(spark, input_dir, state_dir)
    return tags.get_current_tags(catalog.tags, catalog.registered())


def gate_tag_sync(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """List the tables eligible for tag sync and report which clusters were skipped and why."""
    plan = _build_tag_sync_plan(spark, input_dir, state_dir)
    eligible_tables = plan.tag_tables
    RunOutput(spark, output_dir).write_all(
        failed_fetches=plan.services.fetches.failed,
        failed_listings=plan.services.listings.failed,
    )
    return eligible_tables


def restrict_tags(
    spark: SparkSession, input_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Return the desired tags for each synced table."""
    return _build_tag_sync_plan(spark, input_dir, state_dir).desired_tags


def attach_tags(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Write a target-agnostic descriptor for each desired table, with its tags as a map.

    ``tags_known`` is false if the tags were not fetched, which is distinct from having no tags.
    """
    plan = SyncPlan.open(spark, input_dir, state_dir)
    tags_known_flags = plan.tag_tables.select(
        *TABLE_KEY, F.lit(True).alias("tags_known")
    )
    tables = plan.services.desired_tables.join(
        tags_known_flags, TABLE_KEY, "left"
    ).fillna(False)
    tables_with_tags = tags.attach_tags(tables, plan.desired_tags)
    descriptors = tables_with_tags.withColumn("tags", F.map_from_entries("tags"))
    written_descriptors = RunOutput(spark, output_dir).write("descriptors", descriptors)
    return written_descriptors.select(
        *TABLE_KEY,
        "location",
        "tags_known",
        F.size("tags").cast("bigint").alias("tag_count"),
        F.to_json("tags").alias("tags_json"),
    )


def tag_listing(
    spark: SparkSession, input_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Format each synced table's source tags as a single line."""
    plan = _build_tag_sync_plan(spark, input_dir, state_dir)
    listing = F.when(F.size("tags") > 0, format_tags("tags")).otherwise("(no tags)")
    tables_with_tags = tags.attach_tags(plan.tag_tables, plan.desired_tags)
    return tables_with_tags.select(*TABLE_KEY, listing.alias("listing"))


def diff_tags(
    spark: SparkSession,
    input_dir: str,
    *,
    state_dir: str | None = None,
    fresh_export: bool = False
) -> DataFrame:
    """Dry-run tag sync, comparing desired, current and owned tags to assign each key an action."""
    plan = SyncPlan.open(
        spark, input_dir, state_dir, TAGGING_MODES, fresh_export=fresh_export
    )
    return plan.tag_changes.drop("owned")


def tags_to_set(
    spark: SparkSession, input_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """List the tags to upsert because they are missing or have a different value."""
    plan = _build_tag_sync_plan(spark, input_dir, state_dir)
    return tags.find_tags_to_set(plan.desired_tags, plan.catalog.tags)


def tags_to_unset(
    spark: SparkSession, input_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """List the stale tags to remove: owned tags that are still present but no longer desired."""
    changes = _build_tag_sync_plan(spark, input_dir, state_dir).tag_changes
    return changes.filter(has_action(UNSET)).select(*TAG_KEY, "old_value")


def apply_tag_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    attempt: int = 1,
) -> DataFrame:
    """Write a preview of the tag table after a run, and the changes rejected by the catalog."""
    run = SyncRun(SyncPlan.open(spark, input_dir, state_dir), attempt)
    next_tags, _ = RunOutput(spark, output_dir).write_all(
        next_tags=run.preview(TAGS), refused_changes=run.tag_changes.filter("refused")
    )
    return next_tags


def export_tag_script(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    catalog_name: str = DEFAULT_CATALOG,
) -> DataFrame:
    """Write the tag changes as at most one SET and one UNSET statement per table, in that order."""
    script = scripts.tag_script(
        _build_tag_sync_plan(spark, input_dir, state_dir).tag_changes, catalog_name
    )
    return RunOutput(spark, output_dir).write(
        "tag_script", script.orderBy(*TABLE_KEY, "kind")
    )


def export_property_script(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    catalog_name: str = DEFAULT_CATALOG,
) -> DataFrame:
    """Write the tag changes as ``tag.<key>`` table properties, for catalogs without tag support."""
    changes = _build_tag_sync_plan(spark, input_dir, state_dir).tag_changes
    script = scripts.tag_script(changes, catalog_name, TAGS_AS_PROPERTIES)
    return RunOutput(spark, output_dir).write(
        "property_script", script.orderBy(*TABLE_KEY, "kind")
    )


def export_run_script(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    catalog_name: str = DEFAULT_CATALOG,
    fresh_export: bool = False,
) -> DataFrame:
    """Write a full run as one script: catalog, schemas, registrations, tags and tag ownership.

    Created or recreated tables start without tags, so all their tags and owned keys are reapplied.
    Tags-only scopes use manifest files instead of ownership statements.
    """
    plan = SyncPlan.open(spark, input_dir, state_dir, fresh_export=fresh_export)
    run = SyncRun(plan, attempt=None)
    output = RunOutput(spark, output_dir)
    next_tags = run.preview(TAGS)
    next_ownership = run.preview(OWNERSHIP)
    table_upserts = run.table_changes.filter(has_action(ADD, UPDATE))
    created_tables = materialize(
        drop_blocked_adds(table_upserts, plan.catalog.registry).select(*TABLE_KEY)
    )

    tag_changes = union_by_name(
        not_matching(run.tag_changes, created_tables, TABLE_KEY),
        tags.to_tag_additions(matching(next_tags, created_tables, TABLE_KEY)),
    )
    owned_key_lists = union_by_name(
        not_matching(
            manifests.filter_property_changes(run.changed_key_lists),
            created_tables,
            TABLE_KEY,
        ),
        manifests.with_owned_keys(
            created_tables, matching(next_ownership, created_tables, TABLE_KEY)
        ).filter(F.size("keys") > 0),
    )
    live_scopes = plan.services.listings.live
    script = scripts.build_run_script(
        live_scopes, run.table_changes, tag_changes, owned_key_lists, catalog_name
    )
    catalog_statement = spark.range(1, numPartitions=1).select(
        F.col("id").alias("statement_no"),
        F.lit("catalog").alias("kind"),
        create_catalog(catalog_name).alias("statement"),
    )
    run.write_manifest_files(output)
    sorted_script = union_by_name(script, catalog_statement).orderBy(
        "schema_name", "statement_no"
    )
    return output.write("run_script", sorted_script).dropna(subset="schema_name")


def tag_change_summary(
    spark: SparkSession, input_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Report how many tags a run would set and remove per table, or that it is up to date."""
    plan = _build_tag_sync_plan(spark, input_dir, state_dir)
    return summaries.build_tag_change_summary(plan.tag_tables, plan.tag_changes)


def sync_summary(
    spark: SparkSession, input_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Count the planned table and tag changes per schema."""
    plan = SyncPlan.open(spark, input_dir, state_dir)
    plan.read_ahead()
    schemas = plan.catalog.inputs.scopes(SERVICE_MODES).select("schema_name")
    return summaries.build_sync_summary(schemas, plan.table_changes, plan.tag_changes)


def foreign_tag_losses(
    spark: SparkSession, input_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Find manually set tags a run would overwrite, take ownership of or drop with their table."""
    plan = SyncPlan.open(spark, input_dir, state_dir)
    plan.read_ahead()
    removed_table_tags = tags.get_current_tags(
        plan.catalog.tags, plan.table_changes.filter(has_action(REMOVE))
    )
    tags_with_ownership = tags.mark_owned(removed_table_tags, plan.catalog.ownership)
    return tags.find_foreign_tag_losses(plan.tag_changes, tags_with_ownership)


def carry_tags_on_rename(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    catalog_name: str = DEFAULT_CATALOG,
) -> DataFrame:
    """List the manually set tags that renamed tables would lose and write a script to restore them.

    A sync treats a rename as one table removed and another added at the same location, ignoring
    trailing slashes. Run this job before the sync and its script afterwards. If a managed table or
    view already has the new name, no tags are copied and the rename goes to ``blocked_renames``.
    """
    plan = SyncPlan.open(spark, input_dir, state_dir)
    plan.read_ahead()
    normalized_locations = {
        name: strip_trailing_slashes(name) for name in ("old_location", "new_location")
    }
    changes = materialize(plan.table_changes.withColumns(normalized_locations))
    applicable_changes = drop_blocked_adds(changes, plan.catalog.registry)
    valid_renames = materialize(
        conflicts.detect_renamed_tables(applicable_changes, plan.services.topics)
    )
    attempted_renames = conflicts.detect_renamed_tables(changes, plan.services.topics)

    foreign_tags = plan.catalog.tags.join(plan.catalog.ownership, TAG_KEY, "left_anti")
    desired_and_current_tags = plan.desired_tags.union(plan.catalog.tags)
    tags_to_restore = materialize(
        tags.carry_over_foreign_tags(
            valid_renames, foreign_tags, desired_and_current_tags
        )
    )
    RunOutput(spark, output_dir).write_all(
        tag_script=scripts.tag_script(
            tags.to_tag_additions(tags_to_restore), catalog_name
        ),
        blocked_renames=attempted_renames.join(valid_renames, TABLE_KEY, "left_anti"),
    )
    return tags_to_restore
