"""Jobs that recover from manual catalog changes, interrupted runs and rejected tag writes."""

from contextlib import suppress
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession

from lakerecon.model import TAGGING_MODES
from lakerecon.operators import drift, retries, summaries, tags
from lakerecon.plans.catalog import REGISTRY, Catalog, start_run
from lakerecon.plans.feeds import Services
from lakerecon.plans.sync import SyncPlan, run_all_modes, build_tag_sync_edits
from lakerecon.sources.outputs import RunOutput
from lakerecon.sources.scratch import materialize
from lakerecon.sources.state import Tables, VersionedTables


class _SimulatedCrash(Exception):
    """Raised to abort the first run of the crash recovery drill."""


class _CrashingStore(VersionedTables):
    """A state store that writes the registry, then crashes before writing tags and ownership."""

    def prepare(self, *, replace: Tables, merge: Tables) -> NoReturn:
        def select_registry(tables: Tables) -> Tables:
            return {table: df for table, df in tables.items() if table is REGISTRY}

        super().prepare(replace=select_registry(replace), merge=select_registry(merge))
        raise _SimulatedCrash


def rerun_after_stop(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Simulate a crash between writes, restart the run, and count the changes a third run finds.

    Only name conflicts with other table types and rejected tag writes should remain. The runs
    share decoded pages, but each one reopens the state directory.
    """
    initial, output = start_run(spark, input_dir, output_dir, state_dir)
    services = Services(initial.inputs)
    state_dir = initial.store.folder.uri

    with suppress(_SimulatedCrash):
        crashing_catalog = Catalog(initial.inputs, _CrashingStore(spark, state_dir))
        run_all_modes(services, crashing_catalog, output, attempt=1)

    restarted = Catalog.open(spark, input_dir, state_dir)
    if set(restarted.registry.inputFiles()) != set(initial.registry.inputFiles()):
        raise RuntimeError("Readers can see the registry of a run that did not finish")
    run_all_modes(services, restarted, RunOutput(spark, output.root), attempt=1)

    recovered = Catalog.open(spark, input_dir, state_dir)
    summary = run_all_modes(
        services, recovered, RunOutput(spark, output.root), attempt=2
    )
    return summary.select("schema_name", *summaries.CHANGE_COUNTS)


def repair_catalog_drift(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    attempt: int = 2,
    fresh_export: bool = True,
) -> DataFrame:
    """Sync against a fresh catalog export, and report changes made outside the sync.

    Stored ownership is preserved. If no state exists yet, an initial run creates it first. Without
    ``fresh_export``, this is a regular rerun and detects no drift.
    """
    initial, output = start_run(spark, input_dir, output_dir, state_dir)
    services = Services(initial.inputs)
    state_dir = initial.store.folder.uri
    if not initial.store.version_no:
        run_all_modes(services, initial, output, attempt=1)
        output = RunOutput(spark, output.root)

    def get_items(catalog: Catalog) -> DataFrame:
        return drift.build_catalog_items(catalog.registry, catalog.tags)

    repaired = Catalog.open(spark, input_dir, state_dir, fresh_export=fresh_export)
    stored = get_items(Catalog.open(spark, input_dir, state_dir))
    exported = get_items(repaired)
    run_all_modes(services, repaired, output, attempt)
    report = drift.build_drift_report(
        stored, exported, get_items(repaired), repaired.ownership
    )
    return output.write("catalog_drift", report)


def retry_until_settled(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Commit the tags and ownership that repeated syncs converge to, and report the retries."""
    catalog, output = start_run(spark, input_dir, output_dir, state_dir)
    plan = SyncPlan(Services(catalog.inputs, TAGGING_MODES), catalog)
    changes = tags.mark_all_accepted(materialize(plan.tag_changes))
    outcomes = catalog.inputs.read("tag_outcomes")
    report = output.write(
        "retries", retries.build_retry_report(plan.tag_tables, changes, outcomes)
    )
    catalog.commit(build_tag_sync_edits(changes))
    return report
