"""Event-driven registration of tables on their first commit, without waiting for a full sync."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerecon.functions.names import is_safe_name
from lakerecon.model import LISTING_MODES, SNAPSHOT_KEY, TABLE_KEY
from lakerecon.operators import first_commits, pages, registry
from lakerecon.operators.first_commits import FOLDER_KEY, TABLE_TOPIC_KEY
from lakerecon.operators.topics import validate_topics
from lakerecon.plans.catalog import REGISTRY, Catalog, start_run
from lakerecon.plans.feeds import Services
from lakerecon.plans.sync import SyncPlan, SyncRun
from lakerecon.scaling.joins import skew_safe_join, matching, filter_by_batch_keys
from lakerecon.scaling.keyed import DELETED_COLUMN, union_by_name, to_upserts
from lakerecon.sources.inputs import Inputs
from lakerecon.sources.ordered_files import build_pushdown_filter, stage_in_order
from lakerecon.sources.scratch import materialize
from lakerecon.sources.state import StoredTable, Tables, VersionedTables
from lakerecon.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    define_page_table,
    run_stream,
)

REGISTRATIONS = StoredTable(
    "event_registrations",
    tuple(TABLE_KEY),
    "schema_name string, table_name string, location string, triggered_at timestamp, action string",
)
LISTED_REGISTRATIONS = StoredTable(
    "listed_registrations",
    tuple(TABLE_KEY),
    """schema_name string, table_name string, location string, snapshot_id bigint,
    triggered_at timestamp, listed_at timestamp, action string""",
)
FIRST_TRIGGERS = StoredTable(
    "first_triggers", ("folder",), "folder string, at timestamp"
)
TABLE_OBSERVATIONS = StoredTable(
    "sightings",
    ("folder", *TABLE_KEY, "snapshot_id"),
    """folder string, schema_name string, table_name string, snapshot_id bigint, location string,
    listed_at timestamp""",
)
TRIGGERS = StoredTable("triggers", ("folder", "at"), "folder string, at timestamp")
RUNNING_READINGS = StoredTable(
    "running_readings",
    ("folder", "period", "at", *TABLE_KEY),
    "folder string, period bigint, at timestamp, schema_name string, table_name string",
)
CONFIRMATIONS = StoredTable(
    "confirmations",
    tuple(TABLE_KEY),
    "schema_name string, table_name string, committed_at timestamp, confirmed_at timestamp",
)

# Maximum delay between a first commit and a confirming reading. The scheduled run handles the rest.
CONFIRMATION_WINDOW = timedelta(minutes=15)


def register_on_commit(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Register each desired table as soon as its first commit notification arrives.

    Desired tables are read once at startup, so use ``register_when_listed`` for long-running
    streams. Updates and deletes are left to the next full sync.
    """
    catalog = Catalog.for_writing(spark, input_dir, state_dir)
    _run_registration_stream(Services(catalog.inputs), catalog, pace)
    return catalog.store.read(REGISTRATIONS)


def _run_registration_stream(services: Services, catalog: Catalog, pace: Pace) -> None:
    store = catalog.store
    desired_tables = stage_in_order(
        first_commits.with_folder(services.desired_tables), FOLDER_KEY
    )

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        new_triggers = materialize(first_commits.get_earliest_triggers(batch_df))
        triggered_tables = materialize(
            first_commits.get_triggered_tables(
                desired_tables.filter(build_pushdown_filter(new_triggers, FOLDER_KEY)),
                new_triggers,
            )
        )
        existing_tables, stored_registrations = _read_stored_rows(
            catalog, REGISTRATIONS, triggered_tables
        )
        registrations = first_commits.build_registration_records(
            triggered_tables, existing_tables, stored_registrations
        )
        inserts = registry.build_registry_edits(
            existing_tables, registry.to_add_changes(triggered_tables)
        )
        catalog.commit({REGISTRY: inserts, REGISTRATIONS: to_upserts(registrations)})

    events = catalog.inputs.stream("storage_events", pace.files_per_batch)
    run_stream(
        "register_on_commit",
        first_commits.extract_triggers(events),
        merge_batch,
        store,
        pace,
    )


def _read_stored_rows(
    catalog: Catalog, registration_table: StoredTable, tables: DataFrame
) -> list[DataFrame]:
    """Return the registry rows and the stream's registration records for the given tables."""
    key_filter = build_pushdown_filter(tables, TABLE_KEY)
    stored_dfs = catalog.read(REGISTRY, key_filter), catalog.store.read(
        registration_table, key_filter
    )
    return [filter_by_batch_keys(df, tables, TABLE_KEY) for df in stored_dfs]


def register_when_listed(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Register each table once a listing after its first commit shows its topic running.

    Listings are also streamed, so topics created after startup are registered. Commits and
    listings may arrive in either order and with any delay. Tables are never deleted.
    """
    catalog = Catalog.for_writing(spark, input_dir, state_dir)
    inputs, store = catalog.inputs, catalog.store
    valid_scopes = inputs.scopes(LISTING_MODES).filter(is_safe_name("schema_name"))
    scopes = stage_in_order(
        valid_scopes.select("cluster_id", "schema_name"), ["cluster_id"]
    )

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        is_trigger = F.col("folder").isNotNull()
        new_triggers = materialize(
            first_commits.get_earliest_triggers(batch_df.filter(is_trigger))
        )
        new_observations, page_buffer_edits = _get_new_table_observations(
            store, batch_df.filter(~is_trigger), scopes
        )

        stored_triggers = store.matching(
            FIRST_TRIGGERS, union_by_name(new_triggers, new_observations), FOLDER_KEY
        )
        triggers = materialize(
            first_commits.get_earliest_triggers(
                union_by_name(new_triggers, stored_triggers)
            )
        )
        observations = union_by_name(
            new_observations,
            store.matching(TABLE_OBSERVATIONS, new_triggers, FOLDER_KEY),
        )
        first_listings = materialize(
            first_commits.get_first_listings_after_trigger(observations, triggers)
        )
        existing_tables, stored_registrations = _read_stored_rows(
            catalog, LISTED_REGISTRATIONS, first_listings
        )
        registrations = materialize(
            first_commits.find_superseding_listings(
                first_listings, existing_tables, stored_registrations
            )
        )
        catalog.commit(
            {
                REGISTRY: registry.build_registry_edits(
                    existing_tables,
                    first_commits.listings_to_table_changes(registrations),
                ),
                LISTED_REGISTRATIONS: to_upserts(registrations),
                FIRST_TRIGGERS: to_upserts(
                    matching(triggers, new_triggers, FOLDER_KEY)
                ),
                TABLE_OBSERVATIONS: to_upserts(new_observations),
                **page_buffer_edits,
            }
        )

    combined_stream = union_by_name(
        first_commits.extract_triggers(
            inputs.stream("storage_events", pace.files_per_batch)
        ),
        inputs.stream("topic_pages", pace.files_per_batch),
    )
    run_stream("register_when_listed", combined_stream, merge_batch, store, pace)
    return store.read(LISTED_REGISTRATIONS)


def _get_new_table_observations(
    store: VersionedTables, raw_pages: DataFrame, scopes: DataFrame
) -> tuple[DataFrame, Tables]:
    """Return table observations from newly completed snapshots, and edits to the page buffer."""
    cluster_key = ["cluster_id"]
    scopes = scopes.filter(build_pushdown_filter(raw_pages, cluster_key))
    new_pages = materialize(
        pages.decode_topic_pages(matching(raw_pages, scopes, cluster_key))
    )
    buffer_table = define_page_table("waiting_topic_pages", new_pages)
    merged_pages = materialize(
        pages.merge_buffered_pages(
            new_pages, store.matching(buffer_table, new_pages, SNAPSHOT_KEY)
        )
    )
    snapshot_status = pages.compute_snapshot_status(merged_pages)
    complete_snapshots = materialize(
        skew_safe_join(snapshot_status.filter(pages.is_complete()), scopes, cluster_key)
    )
    observations = first_commits.get_table_observations(
        validate_topics(pages.explode_entries(merged_pages, complete_snapshots))
    )

    delete_markers = complete_snapshots.select(
        *SNAPSHOT_KEY, F.lit(True).alias(DELETED_COLUMN)
    )
    flagged_pages = skew_safe_join(
        merged_pages, delete_markers, SNAPSHOT_KEY, "left"
    ).fillna({DELETED_COLUMN: False})
    return materialize(observations), {
        buffer_table: flagged_pages.filter(F.col(DELETED_COLUMN) == F.col("is_held"))
    }


def safety_net_sweep(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Process pending registration events, then run a full sync to report changes they missed."""
    catalog, output = start_run(spark, input_dir, output_dir, state_dir)
    services = Services(catalog.inputs)
    registry_before = catalog.registry

    _run_registration_stream(services, catalog, AVAILABLE_NOW)
    inserted_tables = catalog.registry.join(registry_before, TABLE_KEY, "left_anti")
    event_registrations = catalog.store.read(REGISTRATIONS).join(
        inserted_tables, TABLE_KEY, "left_semi"
    )

    full_sync = SyncRun(SyncPlan(services, catalog), with_tags=False)
    full_sync.execute(output)
    return first_commits.classify_change_sources(
        event_registrations, full_sync.table_changes, catalog.registry
    )


def confirm_ready_stream(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Confirm a table is safe to register once its topic is seen running after its first commit.

    Commits and readings may arrive in either order and with any delay.
    """
    inputs = Inputs(spark, input_dir)
    store = VersionedTables(spark, state_dir)
    desired_tables = stage_in_order(Services(inputs).desired_tables, TABLE_TOPIC_KEY)
    window = CONFIRMATION_WINDOW

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        deduplicated_df = materialize(batch_df.distinct())
        new_triggers = deduplicated_df.dropna(subset="folder").select("folder", "at")
        candidate_tables = desired_tables.filter(
            build_pushdown_filter(deduplicated_df, TABLE_TOPIC_KEY)
        )
        enriched_readings = materialize(
            first_commits.enrich_readings(deduplicated_df, candidate_tables, window)
        )
        confirmed_tables = store.matching(CONFIRMATIONS, enriched_readings, TABLE_KEY)
        readings = materialize(
            first_commits.drop_readings_after_confirmation(
                enriched_readings, confirmed_tables
            )
        )

        periods = first_commits.get_confirmation_periods(new_triggers, window)
        triggers_and_readings = union_by_name(
            *(new_triggers, store.matching(RUNNING_READINGS, periods, periods.columns)),
            *(readings, store.matching(TRIGGERS, readings, FOLDER_KEY)),
        )
        new_confirmations = materialize(
            first_commits.find_confirmations(triggers_and_readings, window)
        )
        stored_confirmations = store.matching(
            CONFIRMATIONS, new_confirmations, TABLE_KEY
        )
        store.commit(
            merge={
                CONFIRMATIONS: to_upserts(
                    first_commits.merge_confirmations(
                        new_confirmations, stored_confirmations
                    )
                ),
                TRIGGERS: to_upserts(new_triggers),
                RUNNING_READINGS: to_upserts(readings),
            }
        )

    combined_stream = union_by_name(
        first_commits.extract_triggers(
            inputs.stream("storage_events", pace.files_per_batch)
        ),
        first_commits.filter_running_readings(
            inputs.stream("phase_readings", pace.files_per_batch)
        ),
    )
    run_stream("confirm_ready", combined_stream, merge_batch, store, pace)
    return store.read(CONFIRMATIONS)
