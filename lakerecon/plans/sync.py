"""Plan and execute a catalog sync from the topic and tag services."""

from collections.abc import Sequence
from functools import cached_property, partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession

from lakerecon.model import REMOVE, SERVICE_MODES, TABLE_KEY
from lakerecon.operators import (
    entities,
    manifests,
    pages,
    registry,
    summaries,
    tags,
    topics,
)
from lakerecon.operators.scopes import find_unread_source_scopes
from lakerecon.plans.catalog import OWNERSHIP, REGISTRY, TAGS, Catalog
from lakerecon.plans.feeds import Services
from lakerecon.scaling.joins import matching
from lakerecon.scaling.keyed import to_deletes, union_by_name
from lakerecon.sources.outputs import RunOutput, run_concurrently
from lakerecon.sources.scratch import materialize
from lakerecon.sources.state import StoredTable, Tables


def compare_tags(
    catalog: Catalog,
    tables: DataFrame,
    desired_tags: DataFrame,
    key_filter: Column | bool = True,
) -> DataFrame:
    """Diff desired, current and owned tags for ``tables``, which must all satisfy ``key_filter``.

    All three inputs must be restricted to ``tables``. Restricting only the desired tags would
    cause a failed fetch to remove all owned tags.
    """
    current_tags = tags.get_current_tags(catalog.read(TAGS, key_filter), tables)
    owned_keys = matching(catalog.read(OWNERSHIP, key_filter), tables, TABLE_KEY)
    return tags.diff_tags(desired_tags, current_tags, owned_keys)


def build_tag_sync_edits(changes: DataFrame) -> Tables:
    """Build tag and ownership edits from attempted tag changes."""
    return {
        TAGS: tags.build_tag_edits(changes),
        OWNERSHIP: tags.build_ownership_edits(changes),
    }


def build_untag_edits(catalog: Catalog, tables: DataFrame) -> Tables:
    """Build edits that delete all tags and ownership records for ``tables``."""
    return {
        state_table: to_deletes(matching(catalog.read(state_table), tables, TABLE_KEY))
        for state_table in (TAGS, OWNERSHIP)
    }


class SyncPlan:
    """Read-only plan of the changes needed to reconcile a catalog with the source services."""

    def __init__(self, services: Services, catalog: Catalog):
        self.services = services
        self.catalog = catalog

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        input_dir: str,
        state_dir: str | None = None,
        modes: Sequence[str] = SERVICE_MODES,
        *,
        fresh_export: bool = False,
    ) -> Self:
        """Create a plan for the scopes in ``input_dir`` whose mode is in ``modes``."""
        catalog = Catalog.open(spark, input_dir, state_dir, fresh_export=fresh_export)
        return cls(Services(catalog.inputs, modes), catalog)

    @cached_property
    def table_changes(self) -> DataFrame:
        """All desired or registered tables in the live scopes, each with its planned action."""
        live_scopes = self.services.listings.live
        registered = registry.get_registered_tables(self.catalog.registry, live_scopes)
        changes = registry.diff_tables(self.services.desired_tables, registered)
        return registry.suppress_removals(
            changes,
            find_unread_source_scopes(self.catalog.inputs.scopes(), live_scopes),
        )

    @cached_property
    def tag_tables(self) -> DataFrame:
        """The tables whose tags are synced."""
        self.services.read_all()
        desired = self.services.desired_tables if self.services.listing_modes else None
        return materialize(
            tags.get_tag_sync_tables(
                self.services.fetches.live, self.catalog.registry, desired
            )
        )

    @cached_property
    def desired_tags(self) -> DataFrame:
        """The desired tags for ``tag_tables``."""
        tables = self.tag_tables
        return tags.get_desired_tags(self.services.entities, tables)

    @cached_property
    def tag_changes(self) -> DataFrame:
        """All desired, current or owned keys for ``tag_tables``, each with its planned action."""
        self.read_ahead()
        return compare_tags(self.catalog, self.tag_tables, self.desired_tags)

    def read_ahead(self) -> None:
        """Prefetch and decode pages and manifests concurrently, for callers that need both."""
        spark = self.catalog.inputs.spark
        run_concurrently(spark, self.services.read_all, lambda: self.catalog.ownership)


class SyncRun:
    """A single attempt to execute a plan, with its materialized changes, edits and reports.

    ``attempt`` selects the catalog's tag write results from ``tag_outcomes``. If it is ``None``,
    all writes are treated as successful.
    """

    def __init__(
        self, plan: SyncPlan, attempt: int | None = 1, *, with_tags: bool = True
    ):
        self.plan = plan
        self.attempt = attempt
        self._syncs_tables = bool(plan.services.listing_modes)
        self._syncs_tags = with_tags and bool(plan.services.tagging_modes)
        self._catalog = plan.catalog
        self._inputs = plan.catalog.inputs

    @cached_property
    def table_changes(self) -> DataFrame:
        """The plan's table changes, materialized."""
        return materialize(self.plan.table_changes)

    @cached_property
    def tag_changes(self) -> DataFrame:
        """The plan's tag changes, with writes rejected by the catalog marked as ``refused``."""
        if self.attempt is None:
            return materialize(tags.mark_all_accepted(self.plan.tag_changes))
        outcomes = self._inputs.read("tag_outcomes")
        return materialize(
            tags.with_outcomes(self.plan.tag_changes, outcomes, self.attempt)
        )

    @cached_property
    def changed_key_lists(self) -> DataFrame:
        """The updated list of owned keys for each synced table whose tag ownership changes."""
        next_ownership = tags.with_next_ownership(self.tag_changes)
        return materialize(
            manifests.changed_key_lists(next_ownership, self.plan.tag_tables)
        )

    @cached_property
    def edits(self) -> Tables:
        """The edits for each state table that this run can modify."""
        catalog, edits = self._catalog, {}
        syncs_both = self._syncs_tables and self._syncs_tags
        if syncs_both:
            self.plan.read_ahead()
            run_concurrently(
                self._inputs.spark, lambda: self.table_changes, lambda: self.tag_changes
            )
        if self._syncs_tables:
            edits[REGISTRY] = registry.build_registry_edits(
                catalog.registry, self.table_changes
            )
        if self._syncs_tags:
            edits |= build_tag_sync_edits(self.tag_changes)
        if syncs_both:
            # Cascade table removals to tags and ownership. A location change preserves both.
            removed = self.table_changes.filter(registry.has_action(REMOVE))
            for table, deletes in build_untag_edits(catalog, removed).items():
                edits[table] = union_by_name(edits[table], deletes)
        return edits

    def preview(self, table: StoredTable) -> DataFrame:
        """Return ``table`` with this run's edits applied, without committing them."""
        return self._catalog.edited(table, self.edits[table])

    def write_manifests(self, output: RunOutput) -> None:
        """Write changed manifest properties as a table and changed manifest files as text."""
        properties = manifests.export_manifest(
            manifests.filter_property_changes(self.changed_key_lists)
        )
        write_properties = partial(output.write, "manifest_properties", properties)
        run_concurrently(
            output.spark, write_properties, partial(self.write_manifest_files, output)
        )

    def write_manifest_files(self, output: RunOutput) -> None:
        """Write a directory per changed schema. Its part files, in name order, form a JSON object."""
        catalog = self._catalog
        lines = manifests.build_changed_files(
            self.changed_key_lists, catalog.ownership, catalog.landed_manifests
        )
        output.write_texts("manifest_files", lines, *TABLE_KEY)

    def execute(self, output: RunOutput) -> None:
        """Write the new state and all reports, publishing the state only if all writes succeed."""
        report_writers = [self._report_tables] if self._syncs_tables else []
        report_writers += (
            [self._report_tags, self.write_manifests] if self._syncs_tags else []
        )
        self._catalog.commit(
            self.edits, *[partial(writer, output) for writer in report_writers]
        )

    def _report_tables(self, output: RunOutput) -> None:
        services = self.plan.services
        output.write_all(
            table_changes=registry.filter_pending_changes(self.table_changes),
            skipped_topics=services.topics.filter(~topics.is_eligible()),
            failed_listings=services.listings.failed,
            quarantined_topic_pages=pages.filter_failed_pages(services.listings.pages),
        )

    def _report_tags(self, output: RunOutput) -> None:
        services = self.plan.services
        output.write_all(
            tag_changes=self.tag_changes.filter(tags.is_write()),
            dropped_keys=entities.dropped_keys(services.entities),
            failed_fetches=services.fetches.failed,
            quarantined_tag_pages=pages.filter_failed_pages(services.fetches.pages),
            unreadable_manifests=manifests.find_unreadable_files(
                self._catalog.landed_manifests
            ),
        )


def run_all_modes(
    services: Services, catalog: Catalog, output: RunOutput, attempt: int
) -> DataFrame:
    """Sync each scope in its configured mode, then write and return one summary row per scope."""
    run = SyncRun(SyncPlan(services, catalog), attempt)
    run.execute(output)
    scopes = summaries.compute_run_status(
        catalog.inputs.scopes(SERVICE_MODES),
        services.listings.scopes,
        services.fetches.scopes,
    )
    summary = summaries.count_per_schema(
        summaries.build_sync_summary(scopes, run.table_changes, run.tag_changes),
        tables_after=catalog.registry,
        tags_after=catalog.tags,
        owned_after=catalog.ownership,
    )
    return output.write("summary", summary)
