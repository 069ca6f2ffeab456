"""Tests for tag sync, tag ownership, and runs that persist both. Failed responses are synthetic."""

import json

import pytest

from lakerecon.jobs import ownership, recovery, runs, tagging
from lakerecon.model import TAG_KEY
from lakerecon.operators import manifests
from lakerecon.plans.catalog import Catalog
from lakerecon.sources.outputs import RunOutput
from tests.support.landing import (
    LandingZone,
    make_entity,
    make_tag_page,
    make_topic_page,
    make_page,
    make_scope,
    table,
    topic,
)
from tests.support.results import (
    manifest_files,
    collect_sorted_rows,
    get_run_dir,
    read_output_table,
)


def open_catalog(spark, landing, output_dir):
    return Catalog.open(spark, landing.path, output_dir / "state")


@pytest.fixture
def four_outcomes(landing):
    """Set up four tables with owned tags ``a, b``, desired tags ``a, c`` and some write failures."""
    names = ["both_fail", "ok", "set_fails", "unset_fails"]
    landing.add("sync_scopes", make_scope())
    landing.add("topic_pages", make_topic_page(*map(topic, names)))
    landing.add(
        "tag_pages", make_tag_page(*[make_entity(name, "a", "c") for name in names])
    )
    landing.add(
        "catalog_tags", *[("s", name, key, "true") for name in names for key in "ab"]
    )
    landing.add("tag_manifests", *[("s", name, "property", "a,b") for name in names])
    landing.add(
        "tag_outcomes",
        ("s", "both_fail", 1, False, False, "denied"),
        ("s", "both_fail", 2, True, False, "denied"),
        ("s", "set_fails", 1, False, None, "throttled"),
        ("s", "unset_fails", 1, True, False, "locked"),
        ("s", "unset_fails", 3, False, False, "never tried"),
    )
    return landing


def test_tag_diff_assigns_one_of_seven_actions_to_each_key(spark, landing):
    current_tags = {
        "update": "x",
        "unchanged": "true",
        "adopt": None,
        "unset": "x",
        "preserve": "x",
    }
    landing.add("sync_scopes", make_scope())
    landing.add("topic_pages", make_topic_page(topic("t")))
    landing.add(
        "tag_pages",
        make_tag_page(make_entity("t", "add", "update", "unchanged", adopt="")),
    )
    landing.add(
        "catalog_tags", *[("s", "t", key, value) for key, value in current_tags.items()]
    )
    landing.add("tag_manifests", ("s", "t", "property", "unchanged,,unset,forget"))
    actions = dict(
        collect_sorted_rows(tagging.diff_tags(spark, landing.path), "tag_key", "action")
    )
    assert actions == {name: name for name in [*current_tags, "add", "forget"]}


def test_entity_deduplication_keeps_only_last_entity_with_valid_tag(spark, landing):
    landing.add("sync_scopes", make_scope(mode="tags"))
    landing.add("catalog_tables", table("t"), table("bare"))
    entities = (
        make_entity("t", "old"),
        make_entity("t", "b", A=1),
        make_entity("t", "@"),
        make_entity("no_table", "x"),
    )
    landing.add("tag_pages", make_tag_page(*entities))
    assert collect_sorted_rows(
        tagging.tag_listing(spark, landing.path), "table_name", "listing"
    ) == [
        ("bare", "(no tags)"),
        ("t", "A=1, b=true"),
    ]


def test_failed_writes_preserve_state_for_retry(spark, four_outcomes, tmp_path):
    result_df = runs.sync_tables_and_tags(spark, four_outcomes.path, tmp_path)
    assert collect_sorted_rows(result_df, "table_name", "tags", "owned_keys") == [
        ("both_fail", "a=true, b=true", "a,b"),
        ("ok", "a=true, c=true", "a,c"),
        ("set_fails", "a=true", "a,b"),
        ("unset_fails", "a=true, b=true, c=true", "a,b,c"),
    ]
    properties = read_output_table(tmp_path, "manifest_properties")
    manifests_by_table = dict(
        collect_sorted_rows(properties, "table_name", "manifest_text")
    )
    assert manifests_by_table == {"ok": "a,c", "unset_fails": "a,b,c"}
    changes = collect_sorted_rows(
        read_output_table(tmp_path, "tag_changes"), "error_text", "tag_key"
    )
    failed_changes = [change for change in changes if change[0]]
    assert failed_changes == [
        ("denied", "b"),
        ("denied", "c"),
        ("locked", "b"),
        ("throttled", "c"),
    ]


def test_retry_until_settled_matches_sequential_runs(spark, four_outcomes, tmp_path):
    retry_dir = tmp_path / "at once"
    sequential_dir = tmp_path / "repeated"
    report_df = recovery.retry_until_settled(spark, four_outcomes.path, retry_dir)
    assert collect_sorted_rows(
        report_df, "table_name", "rounds", "changes_tried", "failed_writes"
    ) == [
        ("both_fail", 3, 5, 3),
        ("ok", 1, 2, 0),
        ("set_fails", 2, 3, 1),
        ("unset_fails", 2, 3, 1),
    ]
    summaries = [
        runs.reconcile(spark, four_outcomes.path, sequential_dir, attempt=n)
        for n in (1, 2, 3, 4)
    ]
    assert [summary_df.first().tags_synced for summary_df in summaries] == [8, 4, 1, 0]

    actual, expected = (
        open_catalog(spark, four_outcomes, output_dir)
        for output_dir in (retry_dir, sequential_dir)
    )
    assert (
        collect_sorted_rows(actual.tags),
        collect_sorted_rows(actual.ownership),
    ) == (collect_sorted_rows(expected.tags), collect_sorted_rows(expected.ownership))


def test_failed_tag_fetch_preserves_tags_and_does_not_block_table_sync(
    spark, landing, tmp_path
):
    names = ["down", "empty"]
    landing.add(
        "sync_scopes",
        *[make_scope(name, name) for name in names],
        make_scope("bad", "a.b"),
    )
    landing.add(
        "topic_pages", *[make_topic_page(topic("t"), cluster=name) for name in names]
    )
    landing.add(
        "tag_pages",
        make_page(None, cluster="down", ok=False),
        make_tag_page(cluster="empty"),
    )
    for key in ("own", "hand"):
        landing.add("catalog_tags", *[(name, "t", key, "x") for name in names])
    landing.add("tag_manifests", *[(name, "t", "property", "own") for name in names])

    summary_df = runs.reconcile(spark, landing.path, tmp_path)
    assert collect_sorted_rows(
        summary_df, "cluster_id", "status", "added", "tags_synced"
    ) == [
        ("bad", "invalid_scope", 0, 0),
        ("down", "tags_skipped", 1, 0),
        ("empty", "ok", 1, 1),
    ]
    tags = collect_sorted_rows(
        open_catalog(spark, landing, tmp_path).tags, "schema_name", "tag_key"
    )
    assert tags == [("down", "hand"), ("down", "own"), ("empty", "hand")]


def test_report_write_failure_does_not_commit_state(
    spark, four_outcomes, tmp_path, monkeypatch
):
    original_write = RunOutput.write

    def fail_on_one_report(output, name, table_rows):
        if name == "dropped_keys":
            raise OSError("no space left")
        return original_write(output, name, table_rows)

    monkeypatch.setattr(RunOutput, "write", fail_on_one_report)
    with pytest.raises(OSError, match="no space left"):
        runs.reconcile(spark, four_outcomes.path, tmp_path)
    assert list((tmp_path / "state" / "tables" / "registry").iterdir())
    assert open_catalog(spark, four_outcomes, tmp_path).registry.isEmpty()


def test_manifest_file_is_rewritten_only_when_changed(spark, landing, tmp_path):
    landing.add(
        "sync_scopes", make_scope(mode="tags"), make_scope("c2", "same", "tags")
    )
    landing.add(
        "catalog_tables", table("t"), table("emptied"), table("t", schema="same")
    )
    landing.add(
        "tag_pages",
        make_tag_page(make_entity("t", "b", "a")),
        make_tag_page(make_entity("t", "k", cluster="c2"), cluster="c2"),
    )
    landing.add(
        "tag_manifests",
        ("s", None, "file", '{"gone": ["x"], "emptied": ["y"], "bare": []}'),
        ("same", None, "file", '{"t": ["k", "k", ""]}'),
    )
    runs.sync_tags_only(spark, landing.path, tmp_path)
    files = manifest_files(get_run_dir(tmp_path))
    assert files == {
        "s": '{"bare":[],\n "emptied":[],\n "gone":["x"],\n "t":["a","b"]}\n'
    }
    runs.sync_tags_only(spark, landing.path, tmp_path)
    assert manifest_files(get_run_dir(tmp_path)) == {}
    assert collect_sorted_rows(read_output_table(tmp_path, "tag_changes")) == []


def test_multi_partition_manifest_round_trips_as_one_sorted_json_object(
    spark_at_scale, landing, tmp_path
):
    edge_cases = {
        name: ["line\nbreak", 'q"\\'] for name in ["😀", "～", "{ ,}", "new\nline", ""]
    }
    initial_manifest = {f"t{n}": [f"k{n}"] for n in range(300)} | edge_cases
    landing.add("sync_scopes", make_scope(schema="007", mode="tags"))
    landing.add("catalog_tables", table("t7", schema="007"))
    landing.add("tag_pages", make_tag_page(make_entity("t7", "fresh")))
    landing.add("tag_manifests", ("007", None, "file", json.dumps(initial_manifest)))
    ownership.export_manifest(spark_at_scale, landing.path, tmp_path)

    manifest_dir = get_run_dir(tmp_path) / "manifest_files"
    expected = initial_manifest | {"t7": ["fresh"]}
    assert len(list(manifest_dir.glob("*/part-*"))) == 3
    assert list(
        json.loads(manifest_files(manifest_dir.parent)["007"]).items()
    ) == sorted(expected.items())
    entries_df = manifests.parse_manifests(
        manifests.read_files(spark_at_scale, manifest_dir)
    )
    claims = collect_sorted_rows(manifests.read_claims(entries_df), *TAG_KEY)
    assert claims == sorted(
        ("007", name, key) for name, keys in expected.items() for key in keys
    )


def test_fresh_export_reconciles_manual_catalog_changes(spark, landing, tmp_path):
    def add_service_inputs(landing_zone):
        landing_zone.add("sync_scopes", make_scope())
        landing_zone.add("topic_pages", make_topic_page(topic("dropped"), topic("t")))
        landing_zone.add("tag_pages", make_tag_page(make_entity("t", "own")))

    def run_reconcile(**options):
        summary_df = runs.reconcile(spark, updated_landing.path, tmp_path, **options)
        return collect_sorted_rows(summary_df, "added", "removed", "tags_synced")

    updated_landing = LandingZone(tmp_path / "later")
    add_service_inputs(landing)
    add_service_inputs(updated_landing)
    updated_landing.add("catalog_tables", table("t"), table("stray"))
    updated_landing.add(
        "catalog_tags", ("s", "t", "own", "edited"), ("s", "t", "hand", "x")
    )
    runs.reconcile(spark, landing.path, tmp_path)

    assert [run_reconcile(), run_reconcile(fresh_export=True)] == [
        [(0, 0, 0)],
        [(1, 1, 1)],
    ]
    catalog = open_catalog(spark, updated_landing, tmp_path)
    assert collect_sorted_rows(catalog.registry, "table_name") == [("dropped",), ("t",)]
    assert collect_sorted_rows(catalog.tags) == [
        ("s", "t", "hand", "x"),
        ("s", "t", "own", "true"),
    ]
    assert collect_sorted_rows(catalog.ownership) == [("s", "t", "own")]


def test_unreadable_manifests_import_no_ownership(spark, landing, tmp_path):
    landing.add(
        "tag_manifests",
        ("s", "t", "property", "Table s.t does not have property: keys"),
        ("s", None, "file", '{"t": ["k"'),
    )
    assert ownership.import_manifest(spark, landing.path, tmp_path).isEmpty()
    assert collect_sorted_rows(
        read_output_table(tmp_path, "unreadable_manifests"), "manifest_text"
    ) == [('{"t": ["k"',)]


def test_offboarding_exports_foreign_tags_and_preserves_views(spark, landing, tmp_path):
    landing.add("sync_scopes", make_scope())
    landing.add("catalog_tables", table("t"), table("view", kind="VIEW"))
    landing.add(
        "catalog_tags",
        ("s", "t", "own", "1"),
        ("s", "t", "hand", "2"),
        ("s", "view", "hand", "3"),
    )
    landing.add("tag_manifests", ("s", "t", "property", "own"))
    runs.offboard_tables(spark, landing.path, tmp_path)

    assert collect_sorted_rows(read_output_table(tmp_path, "foreign_tags")) == [
        ("s", "t", "hand", "2")
    ]
    catalog = open_catalog(spark, landing, tmp_path)
    assert (
        collect_sorted_rows(catalog.registry, "table_name")
        == collect_sorted_rows(catalog.tags, "table_name")
        == [("view",)]
    )
    assert catalog.ownership.isEmpty()


def test_rename_migrates_manual_tags_unless_set_by_source(spark, landing, tmp_path):
    landing.add("sync_scopes", make_scope())
    landing.add("topic_pages", make_topic_page(topic("new", "s3://b/old")))
    landing.add("tag_pages", make_tag_page(make_entity("new", team="source")))
    landing.add("catalog_tables", table("old"))
    landing.add(
        "catalog_tags", *[("s", "old", key, "x") for key in ("own", "hand", "team")]
    )
    landing.add("tag_manifests", ("s", "old", "property", "own"))

    migrated_tags_df = tagging.carry_tags_on_rename(spark, landing.path, tmp_path)
    assert collect_sorted_rows(migrated_tags_df) == [("s", "new", "hand", "x", "old")]
    assert collect_sorted_rows(
        read_output_table(tmp_path, "tag_script"), "statement"
    ) == [("ALTER TABLE `lake`.`s`.`new` SET TAGS ('hand' = 'x')",)]


def test_tag_migration_ignores_trailing_slash_and_skips_name_conflicts(
    spark, landing, tmp_path
):
    landing.add("sync_scopes", make_scope())
    landing.add(
        "topic_pages",
        make_topic_page(topic("new", "s3://b/old/"), topic("taken", "s3://b/other")),
    )
    landing.add(
        "catalog_tables", table("old"), table("other"), table("taken", kind="MANAGED")
    )
    landing.add("catalog_tags", ("s", "old", "hand", "x"), ("s", "other", "hand", "y"))
    migrated_tags_df = tagging.carry_tags_on_rename(spark, landing.path, tmp_path)
    assert collect_sorted_rows(migrated_tags_df) == [("s", "new", "hand", "x", "old")]
    assert collect_sorted_rows(read_output_table(tmp_path, "blocked_renames")) == [
        ("s", "other", "taken")
    ]
