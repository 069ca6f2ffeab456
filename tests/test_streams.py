"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor, wait
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from lakerecon.cli import JOBS
from lakerecon.plans.catalog import Catalog
from lakerecon.sources.state import VersionedTables
from lakerecon.streaming import monitoring, notifications, registration, snapshots
from lakerecon.streaming.runner import Pace
from tests.support.landing import (
    LandingZone,
    timestamp_at,
    delta_key,
    make_entity,
    make_event,
    make_tag_page,
    iceberg_key,
    make_topic_page,
    make_status_reading,
    make_scope,
    table,
    topic,
)
from tests.support.odd_tables import EdgeCaseTables
from tests.support.parallel import submit_for_selected_tests
from tests.support.results import collect_sorted_rows

STREAMED_TABLES = {
    "reconcile_stream": ["topic_pages"],
    "sync_tags_stream": ["tag_pages"],
    "register_on_commit": ["storage_events"],
    "register_when_listed": ["storage_events", "topic_pages"],
    "confirm_ready_stream": ["storage_events", "phase_readings"],
    "refresh_on_commit": ["storage_events"],
    "track_schemas_stream": ["storage_events"],
    "object_inventory_stream": ["storage_events"],
    "detect_ready_topics_stream": ["phase_readings"],
    "fetch_alarms_stream": ["topic_pages", "tag_pages"],
}


@pytest.fixture(scope="module")
def crashed_results(request, spark, tmp_path_factory):
    """Return futures of each stream's input path and result after three batches and two crashes.

    The second batch fails once before its state is published, and once immediately after.
    """
    root = tmp_path_factory.mktemp("crashes")
    original_publish = VersionedTables.publish
    crash_schedule = {}

    def publish_with_injected_crash(store, version):
        pending_crashes = crash_schedule.get(store.folder.uri)
        crash_point = pending_crashes.pop(0) if pending_crashes else None
        if crash_point != "before":
            original_publish(store, version)
        if crash_point:
            raise RuntimeError("stopped on purpose")

    def run_with_crashes(name):
        landing = land_in_three_batches(root / name, STREAMED_TABLES[name])
        state_dir = root / name / "state"
        run = partial(
            JOBS[name], spark, landing.path, state_dir, Pace(files_per_batch=1)
        )
        crash_schedule[str(state_dir)] = [None, "before", "after"]
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                run()
        return landing.path, run().toArrow()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedTables, "publish", publish_with_injected_crash)
        futures = submit_for_selected_tests(request, run_with_crashes)
        wait(futures.values())
    return futures


def land_in_three_batches(input_dir, streamed_tables):
    landing = LandingZone(input_dir)
    tables = EdgeCaseTables(seed=2).tables()
    tables["phase_readings"].sort(key=lambda row: (row[-1], row[0]))
    for name, table_rows in tables.items():
        batch_size = (
            len(table_rows) // 3 + 1 if name in streamed_tables else len(table_rows)
        )
        for start in range(0, len(table_rows), batch_size):
            landing.add(name, *table_rows[start : start + batch_size])
    return landing


def test_reconcile_stream_applies_only_latest_complete_listing(
    spark, landing, tmp_path
):
    def run_reconcile():
        result_df = snapshots.reconcile_stream(spark, landing.path, tmp_path / "state")
        return collect_sorted_rows(result_df, "table_name", "snapshot_id")

    landing.add("sync_scopes", make_scope())
    landing.add("catalog_tables", table("old"))
    landing.add("topic_pages", make_topic_page(topic("b"), snapshot=5, page_no=1))
    assert run_reconcile() == [("old", None)]
    landing.add("topic_pages", make_topic_page(topic("a"), snapshot=5, more=True))
    assert run_reconcile() == [("a", 5), ("b", 5)]
    landing.add(
        "topic_pages",
        make_topic_page(snapshot=4),
        make_topic_page(snapshot=6, more=True),
    )
    assert run_reconcile() == [("a", 5), ("b", 5)]


def test_synced_tag_is_removed_when_missing_from_next_fetch(spark, landing, tmp_path):
    landing.add("sync_scopes", make_scope(mode="tags"))
    landing.add("catalog_tables", table("t"))
    landing.add("catalog_tags", ("s", "t", "hand", "x"))
    landing.add("tag_pages", make_tag_page(make_entity("t", "first"), snapshot=1))
    landing.add("tag_pages", make_tag_page(make_entity("t", "second"), snapshot=2))
    snapshots.sync_tags_stream(
        spark, landing.path, tmp_path / "state", Pace(files_per_batch=1)
    )

    catalog = Catalog.open(spark, landing.path, tmp_path / "state")
    assert collect_sorted_rows(catalog.tags, "tag_key") == [("hand",), ("second",)]
    assert collect_sorted_rows(catalog.ownership, "tag_key") == [("second",)]


def test_event_registration_is_idempotent_and_sweep_reconciles_remaining_tables(
    spark, landing, tmp_path
):
    state_dir = tmp_path / "state"

    def read_registry():
        return collect_sorted_rows(
            Catalog.open(spark, landing.path, state_dir).registry
        )

    landing.add("sync_scopes", make_scope())
    landing.add(
        "topic_pages",
        make_topic_page(topic("a", "s3://b/a/"), topic("b"), topic("unannounced")),
    )
    landing.add("catalog_tables", table("gone"))
    landing.add("storage_events", make_event(1, delta_key("a", 0), 30))
    registration.register_on_commit(spark, landing.path, state_dir)
    initial_registry = read_registry()
    assert [row[1] for row in initial_registry] == ["a", "gone"]

    landing.add("storage_events", make_event(2, delta_key("a", 0), 10, delay=2000))
    result_df = registration.register_on_commit(spark, landing.path, state_dir)
    assert collect_sorted_rows(result_df) == [
        ("s", "a", "s3://b/a/", timestamp_at(10), "add")
    ]
    assert read_registry() == initial_registry

    landing.add("storage_events", make_event(3, delta_key("b", 0), 40))
    sweep_df = registration.safety_net_sweep(spark, landing.path, tmp_path)
    handlers = dict(collect_sorted_rows(sweep_df, "table_name", "handled_by"))
    assert handlers == {"b": "event", "gone": "sweep", "unannounced": "sweep"}
    assert [row[1] for row in read_registry()] == ["a", "b", "unannounced"]


def test_confirm_ready_joins_across_date_and_batch_boundaries(spark, landing, tmp_path):
    def run_confirm_ready():
        return collect_sorted_rows(
            registration.confirm_ready_stream(spark, landing.path, tmp_path / "state")
        )

    landing.add("sync_scopes", make_scope())
    landing.add("topic_pages", make_topic_page(topic("a"), topic("late")))
    landing.add(
        "phase_readings",
        make_status_reading(1, "a", "RUNNING", 1450),
        make_status_reading(2, "late", "RUNNING", 1450.001),
    )
    assert run_confirm_ready() == []
    landing.add(
        "storage_events",
        make_event(1, delta_key("a", 0), 1435),
        make_event(2, delta_key("late", 0), 1435),
    )
    assert run_confirm_ready() == [("s", "a", timestamp_at(1435), timestamp_at(1450))]


def test_commits_with_missing_or_unreadable_metadata_are_quarantined(
    spark, landing, tmp_path
):
    landing.add("metadata_files", ("s3://b", iceberg_key("t", 1), "{}"))
    landing.add(
        "storage_events", *[make_event(n, iceberg_key("t", n), n) for n in (1, 2, 2)]
    )
    assert notifications.track_schemas_stream(
        spark, landing.path, tmp_path / "state"
    ).isEmpty()

    quarantined_df = VersionedTables(spark, tmp_path / "state").read(
        notifications.UNREADABLE_COMMITS
    )
    assert collect_sorted_rows(quarantined_df, "event_id", "skip_reason") == [
        (1, "unreadable_document"),
        (2, "missing_document"),
    ]


def run_polling_stream(spark, job, landing, state_dir, *batches):
    """Run a polling stream, writing each input batch only after the previous one is committed."""
    with ThreadPoolExecutor() as pool:
        trigger_config = Pace(poll_interval="200 milliseconds")
        future = pool.submit(job, spark, landing.path, state_dir, trigger_config)
        try:
            for batch_no, batch in enumerate(batches, 1):
                landing.add(*batch)
                deadline = time.monotonic() + 300
                while len(list(state_dir.glob("versions/*.json"))) < batch_no:
                    assert not future.done(), future.exception()
                    assert time.monotonic() < deadline
                    time.sleep(0.1)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    return future.result()


def test_polling_stream_publishes_as_files_arrive(spark, landing, tmp_path):
    batches = [
        ("phase_readings", make_status_reading(n, name, "RUNNING", n))
        for n, name in enumerate("ab")
    ]
    result_df = run_polling_stream(
        spark,
        monitoring.detect_ready_topics_stream,
        landing,
        tmp_path / "state",
        *batches,
    )
    assert collect_sorted_rows(result_df, "topic_name") == [("a",), ("b",)]
    assert len(list((tmp_path / "state" / monitoring.READY_FOLDER).iterdir())) == 2


def test_polling_stream_registers_topic_listed_after_first_commit(
    spark, landing, tmp_path
):
    landing.add("sync_scopes", make_scope())
    result_df = run_polling_stream(
        *(spark, registration.register_when_listed, landing, tmp_path / "state"),
        ("storage_events", make_event(1, delta_key("a", 0), 30)),
        (
            "topic_pages",
            make_topic_page(topic("a", phase="PROVISIONING")),
            make_topic_page(snapshot=3, page_no=1),
        ),
        ("topic_pages", make_topic_page(topic("a"), snapshot=3, more=True)),
        ("topic_pages", make_topic_page(topic("a", "s3://b/a/"), snapshot=2)),
    )
    assert collect_sorted_rows(result_df) == [
        ("s", "a", "s3://b/a/", 2, timestamp_at(30), timestamp_at(120), "add")
    ]
    registry_df = Catalog.open(spark, landing.path, tmp_path / "state").registry
    assert collect_sorted_rows(registry_df, "table_name", "table_comment") == [
        ("a", "s3://b/a/")
    ]
