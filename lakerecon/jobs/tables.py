"""Individual table sync steps and preflight checks. These jobs do not modify state."""

from pyspark.sql import DataFrame, SparkSession

from lakerecon.model import ADD, DEFAULT_CATALOG, REMOVE, TABLE_KEY
from lakerecon.operators import conflicts, folders, registry, scopes, scripts, topics
from lakerecon.plans.catalog import REGISTRY, Catalog
from lakerecon.plans.descriptors import plan_inventory_changes
from lakerecon.plans.feeds import load_all_listings
from lakerecon.plans.sync import SyncPlan, SyncRun
from lakerecon.sources.inputs import Inputs
from lakerecon.sources.outputs import RunOutput
from lakerecon.sources.scratch import materialize


def audit_scopes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find scopes that can never sync or that share a schema, and clusters that have no scope."""
    inputs = Inputs(spark, input_dir)
    landed_pages = inputs.read("topic_pages"), inputs.read("tag_pages")
    return scopes.audit_scopes(inputs.scopes(), *landed_pages)


def scan_registry(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """List the external tables managed by sync jobs and report those skipped for unsafe names."""
    catalog = Catalog.open(spark, input_dir, state_dir)
    skipped_tables = registry.find_unsafely_named_tables(
        catalog.registry, catalog.inputs.scopes()
    )
    RunOutput(spark, output_dir).write("unsafely_named_tables", skipped_tables)
    return catalog.registered("cluster_id").select(*TABLE_KEY, "cluster_id", "location")


def diff_tables(
    spark: SparkSession,
    input_dir: str,
    *,
    state_dir: str | None = None,
    fresh_export: bool = False
) -> DataFrame:
    """Dry-run table sync, labelling each table ``add``, ``update``, ``remove`` or ``unchanged``."""
    changes = SyncPlan.open(
        spark, input_dir, state_dir, fresh_export=fresh_export
    ).table_changes
    return changes.select(*TABLE_KEY, "action", "old_location", "new_location")


def sequence_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Write each schema's table changes, numbered in execution order."""
    sequenced_changes = scripts.sequence_changes(
        SyncPlan.open(spark, input_dir, state_dir).table_changes
    )
    sorted_changes = sequenced_changes.orderBy("schema_name", "change_no")
    return RunOutput(spark, output_dir).write("change_plan", sorted_changes)


def apply_table_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Write a preview of the registry after table sync, leaving the current registry unchanged."""
    run = SyncRun(SyncPlan.open(spark, input_dir, state_dir), with_tags=False)
    next_registry = RunOutput(spark, output_dir).write(
        "next_registry", run.preview(REGISTRY)
    )
    return next_registry.select(
        *TABLE_KEY, "table_type", "table_format", "table_comment"
    )


def export_table_script(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    catalog_name: str = DEFAULT_CATALOG,
) -> DataFrame:
    """Write the changes for topic and inventory scopes as ordered CREATE and DROP statements.

    Also writes ``schema_script``, which creates the schemas for new tables and must run first.
    """
    plan = SyncPlan.open(spark, input_dir, state_dir)
    changes = plan.table_changes.unionByName(plan_inventory_changes(plan.catalog))
    output = RunOutput(spark, output_dir)
    script = scripts.table_script(changes, catalog_name).orderBy(
        "schema_name", "statement_no"
    )
    written_script = output.write("table_script", script)
    additions = written_script.filter(registry.has_action(ADD))
    output.write("schema_script", scripts.build_schema_script(additions, catalog_name))
    return written_script


def explain_removals(
    spark: SparkSession, input_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Report the reason for each pending table drop and how much of its schema is being dropped."""
    plan = SyncPlan.open(spark, input_dir, state_dir)
    changes = materialize(plan.table_changes)
    affected_schemas = (
        changes.filter(registry.has_action(REMOVE)).select("schema_name").distinct()
    )
    affected_scopes = plan.services.listings.live.join(
        affected_schemas, "schema_name", "left_semi"
    )
    topic_history = topics.validate_topics(
        load_all_listings(plan.catalog.inputs, affected_scopes).entries(affected_scopes)
    )
    return conflicts.explain_removals(changes, plan.services.topics, topic_history)


def name_conflicts(
    spark: SparkSession, input_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Find desired tables whose name is in use or would collide in a case-insensitive catalog."""
    plan = SyncPlan.open(spark, input_dir, state_dir)
    return conflicts.find_name_conflicts(
        plan.services.desired_tables, plan.catalog.registry
    )


def location_overlaps(
    spark: SparkSession, input_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Find external tables whose locations would be identical or nested after a run."""
    run = SyncRun(SyncPlan.open(spark, input_dir, state_dir), with_tags=False)
    return folders.location_overlaps(run.preview(REGISTRY))
