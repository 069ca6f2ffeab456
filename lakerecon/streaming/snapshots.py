"""Streaming table and tag sync. A snapshot's pages are buffered until it is complete."""

from collections.abc import Callable
from contextvars import copy_context
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerecon.functions.names import is_safe_name
from lakerecon.model import LISTING_MODES, SNAPSHOT_KEY, TABLE_KEY, TAG_KEY, TAGS_MODE
from lakerecon.operators import pages, registry, tags
from lakerecon.operators.entities import filter_cluster_entities
from lakerecon.operators.scopes import find_shared_schemas, with_scope
from lakerecon.operators.topics import build_descriptors, validate_topics
from lakerecon.plans.catalog import REGISTRY, Catalog
from lakerecon.plans.feeds import CurrentFeed
from lakerecon.plans.sync import compare_tags, build_tag_sync_edits
from lakerecon.scaling.joins import skew_safe_join, matching, filter_by_batch_keys
from lakerecon.scaling.keyed import DELETED_COLUMN, keep_last, to_upserts
from lakerecon.sources.ordered_files import build_pushdown_filter, stage_in_order
from lakerecon.sources.scratch import materialize
from lakerecon.sources.state import StoredTable, Tables
from lakerecon.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    define_page_table,
    run_stream,
)

_CLUSTER_KEY = ["cluster_id"]
_SCHEMA_KEY = ["schema_name"]


class SnapshotStream:
    """Streams one page table and applies each cluster's snapshots as they become complete.

    The state holds each cluster's last applied snapshot and the decoded pages of that snapshot
    and newer ones. Pages of older snapshots are dropped without being decoded.
    """

    def __init__(
        self, catalog: Catalog, source: str, decode: pages.Decoder, scopes: DataFrame
    ):
        self._catalog = catalog
        self._store = catalog.store
        self._source, self._decode = source, decode
        self._scopes = stage_in_order(
            scopes.filter(is_safe_name("schema_name")), _CLUSTER_KEY
        )
        self._applied = StoredTable(
            f"applied_{source}",
            ("cluster_id",),
            "cluster_id string, snapshot_id bigint, pages bigint",
        )

    def scopes(self, cluster_filter: Column | bool = True) -> DataFrame:
        """Return the scopes matching the filter, with their last applied ``snapshot_id`` if any."""
        applied = self._store.read(self._applied, cluster_filter)
        return self._scopes.filter(F.lit(cluster_filter)).join(
            applied, _CLUSTER_KEY, "left"
        )

    def run(self, build_edits: Callable[[CurrentFeed], Tables], pace: Pace) -> None:
        """Run the stream, committing edits for newly complete snapshots along with its progress."""

        def merge_batch(batch: DataFrame, _batch_id: int) -> None:
            cluster_filter = build_pushdown_filter(batch, _CLUSTER_KEY)
            scopes = materialize(
                filter_by_batch_keys(self.scopes(cluster_filter), batch, _CLUSTER_KEY)
            )
            new_pages = materialize(self._decode(_drop_stale_pages(batch, scopes)))
            buffer_table = define_page_table(f"held_{self._source}", new_pages)
            all_pages = new_pages.withColumn("is_held", F.lit(False))
            if self._store.has(buffer_table):
                buffered_pages = matching(
                    self._store.read(buffer_table, cluster_filter), scopes, _CLUSTER_KEY
                )
                all_pages = materialize(
                    pages.merge_buffered_pages(new_pages, buffered_pages)
                )
            ready_snapshots = materialize(_find_ready_snapshots(all_pages, scopes))
            progress = {
                self._applied: to_upserts(ready_snapshots),
                buffer_table: _build_pending_page_edits(all_pages, ready_snapshots),
            }
            self._catalog.commit(
                {**build_edits(CurrentFeed(all_pages, ready_snapshots)), **progress}
            )

        page_stream = self._catalog.inputs.stream(self._source, pace.files_per_batch)
        run_stream(self._source, page_stream, merge_batch, self._store, pace)


def _is_older_than(snapshot_id_column: str) -> Column:
    return (F.col("snapshot_id") < F.col(snapshot_id_column)).eqNullSafe(True)


def _drop_stale_pages(batch: DataFrame, scopes: DataFrame) -> DataFrame:
    applied = scopes.select("cluster_id", F.col("snapshot_id").alias("applied_id"))
    return (
        skew_safe_join(batch, applied, _CLUSTER_KEY)
        .filter(~_is_older_than("applied_id"))
        .drop("applied_id")
    )


def _find_ready_snapshots(all_pages: DataFrame, scopes: DataFrame) -> DataFrame:
    """Return the scopes whose latest complete snapshot is not yet applied or has new pages."""
    complete_snapshots = pages.compute_snapshot_status(all_pages).filter(
        pages.is_complete()
    )
    return (
        keep_last(complete_snapshots, _CLUSTER_KEY, ["snapshot_id"])
        .join(scopes, [*SNAPSHOT_KEY, "pages"], "left_anti")
        .join(scopes.drop("snapshot_id", "pages"), _CLUSTER_KEY)
    )


def _build_pending_page_edits(
    all_pages: DataFrame, ready_snapshots: DataFrame
) -> DataFrame:
    """Build edits that buffer new pages that may still be needed and delete superseded ones."""
    latest_ids = ready_snapshots.select(
        "cluster_id", F.col("snapshot_id").alias("ready_id")
    )
    flagged_pages = skew_safe_join(
        all_pages, latest_ids, _CLUSTER_KEY, "left"
    ).withColumn(DELETED_COLUMN, _is_older_than("ready_id"))
    return flagged_pages.filter(F.col(DELETED_COLUMN) == F.col("is_held"))


def reconcile_stream(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Sync the registry with topic listings as their pages arrive, in any order.

    Returns the registry rows of the synced schemas, with each schema's current snapshot ID.
    Removals are suppressed for schemas shared by several scopes, because each listing is partial.
    """
    catalog = Catalog.for_writing(spark, input_dir, state_dir)
    shared_schemas = materialize(find_shared_schemas(catalog.inputs.scopes()))

    def build_edits(listings: CurrentFeed) -> Tables:
        desired = build_descriptors(validate_topics(listings.entries))
        stored = catalog.read(
            REGISTRY, build_pushdown_filter(listings.live, _SCHEMA_KEY)
        )
        changes = registry.diff_tables(
            desired, registry.get_registered_tables(stored, listings.live)
        )
        safe_changes = materialize(registry.suppress_removals(changes, shared_schemas))
        return {
            REGISTRY: registry.build_registry_edits(
                with_scope(stored, listings.live), safe_changes
            )
        }

    scopes = catalog.inputs.scopes(LISTING_MODES)
    stream = SnapshotStream(catalog, "topic_pages", pages.decode_topic_pages, scopes)
    stream.run(build_edits, pace)
    tables = catalog.registry.select(*TABLE_KEY, "table_type", "table_comment")
    return with_scope(tables, stream.scopes(), "snapshot_id")


def sync_tags_stream(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Sync the tags of tags-only scopes with tag fetches as their pages arrive.

    Returns the owned tags of the synced tables, with their source snapshot ID.
    """
    catalog = Catalog.for_writing(spark, input_dir, state_dir)
    stream_context = copy_context()

    # These tables are registered externally. Re-sort the export only when its files change.
    @lru_cache(maxsize=1)
    def stage_registry_export(_files: frozenset[str]) -> DataFrame:
        return stream_context.run(
            stage_in_order, catalog.registry.drop("table_columns"), TABLE_KEY
        )

    def read_registry(schema_filter: Column) -> DataFrame:
        if catalog.is_stored(REGISTRY):
            return catalog.read(REGISTRY, schema_filter)
        return stage_registry_export(frozenset(catalog.registry.inputFiles())).filter(
            schema_filter
        )

    def build_edits(fetches: CurrentFeed) -> Tables:
        schema_filter = build_pushdown_filter(fetches.live, _SCHEMA_KEY)
        tables = materialize(
            tags.get_tag_sync_tables(fetches.live, read_registry(schema_filter))
        )
        desired = tags.get_desired_tags(
            filter_cluster_entities(fetches.entries), tables
        )
        changes = materialize(compare_tags(catalog, tables, desired, schema_filter))
        return build_tag_sync_edits(tags.mark_all_accepted(changes))

    scopes = catalog.inputs.scopes([TAGS_MODE])
    stream = SnapshotStream(catalog, "tag_pages", pages.decode_tag_pages, scopes)
    stream.run(build_edits, pace)
    synced_tables = tags.get_tag_sync_tables(
        stream.scopes().dropna(subset="snapshot_id"), catalog.registry
    )
    return (
        skew_safe_join(
            catalog.tags, synced_tables.select(*TABLE_KEY, "snapshot_id"), TABLE_KEY
        )
        .join(catalog.ownership, TAG_KEY, "left_semi")
        .select(*TAG_KEY, tags.stored_value().alias("tag_value"), "snapshot_id")
    )
