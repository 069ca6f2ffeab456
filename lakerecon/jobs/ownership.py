"""Jobs for tag ownership and the manifests that store it. These jobs do not modify state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerecon.model import TAG_KEY, TAGGING_MODES
from lakerecon.operators import manifests
from lakerecon.plans.catalog import OWNERSHIP, Catalog
from lakerecon.plans.sync import SyncPlan, SyncRun
from lakerecon.sources.inputs import Inputs
from lakerecon.sources.outputs import RunOutput
from lakerecon.sources.scratch import materialize


def import_manifest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse both manifest formats into one row per claimed key, and report unreadable files."""
    inputs = Inputs(spark, input_dir)
    parsed = materialize(manifests.parse_manifests(inputs.read("tag_manifests")))
    RunOutput(spark, output_dir).write(
        "unreadable_manifests", manifests.find_unreadable_files(parsed)
    )
    return manifests.import_manifest(parsed, inputs.scopes())


def next_manifest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    attempt: int = 1,
) -> DataFrame:
    """Write a preview of tag ownership after a run. Failed removals remain owned for retry."""
    run = SyncRun(SyncPlan.open(spark, input_dir, state_dir), attempt)
    return RunOutput(spark, output_dir).write("next_ownership", run.preview(OWNERSHIP))


def export_manifest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    attempt: int = 1,
) -> DataFrame:
    """Export post-run ownership as properties and files, only where a table's keys changed."""
    run = SyncRun(SyncPlan.open(spark, input_dir, state_dir, TAGGING_MODES), attempt)
    run.write_manifests(RunOutput(spark, output_dir))
    return manifests.export_manifest(run.changed_key_lists)


def manifest_conflicts(
    spark: SparkSession, input_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Find tables whose tags are managed by both run types, and report their conflicting keys."""
    catalog = Catalog.open(spark, input_dir, state_dir)
    claims = manifests.read_claims(catalog.landed_manifests)
    return manifests.find_manifest_conflicts(claims, catalog.tags)


def migrate_manifests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Merge both manifest formats into one ownership table, pruning orphaned claims."""
    catalog = Catalog.open(spark, input_dir, state_dir)
    claims = manifests.read_claims(catalog.landed_manifests)
    validated = materialize(
        manifests.validate_claims(claims, catalog.registry, catalog.tags)
    )
    RunOutput(spark, output_dir).write_all(
        ownership=validated.filter("is_kept").select(*TAG_KEY),
        pruned_claims=validated.filter(~F.col("is_kept")).drop("is_kept"),
    )
    return manifests.build_migration_report(validated)
