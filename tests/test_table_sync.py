"""Tests for table sync from listings, inventories and buckets. Malformed inputs are synthetic."""

import json

from pyspark.sql import functions as F

from lakerecon.functions.statements import TAGS_AS_PROPERTIES
from lakerecon.jobs import listings, runs, tables
from lakerecon.operators import registry, scripts, topics
from lakerecon.plans.catalog import Catalog
from lakerecon.plans.feeds import Services
from lakerecon.sources.inputs import COLUMN_LIST_TYPE, Inputs
from lakerecon.streaming import snapshots
from tests.support.landing import (
    timestamp_at,
    columns,
    iceberg_key,
    make_topic_page,
    make_page,
    make_scope,
    table,
    topic,
)
from tests.support.results import to_tuples, collect_sorted_rows, read_output_table


def read_registry(spark, landing, output_dir):
    return Catalog.open(spark, landing.path, output_dir / "state").registry


def test_topic_reject_reason_is_first_failed_check(spark, landing, tmp_path):
    cases = [
        (topic("a"), None),
        (topic("a", formats=None), None),
        (topic("a", formats=["delta"]), None),
        (topic("a", formats=["ICEBERG", "DELTA"]), None),
        (topic("a", formats=["ICEBERG", "delta"]), "bad_format"),
        (topic("a", phase=None, formats=["ICEBERG"]), "not_running"),
        (topic("a\n", phase="FAILED"), "unsafe_name"),
        (topic("a.b", location="S3://b/a"), "bad_scheme"),
        (topic("a.b", location=""), "no_location"),
    ]
    landing.add("topic_pages", make_topic_page(*[entry for entry, _ in cases]))
    validated_df = listings.screen_topics(spark, landing.path, tmp_path)
    assert collect_sorted_rows(validated_df, "pos", "reject_reason") == list(
        enumerate(reason for _, reason in cases)
    )
    assert len(read_output_table(tmp_path, "eligible_topics")) == 4
    assert len(read_output_table(tmp_path, "rejected_topics")) == 5


def test_allowed_schemes_and_formats_are_configurable(spark, landing):
    landing.add("sync_scopes", make_scope())
    landing.add(
        "topic_pages",
        make_topic_page(topic("a", "hdfs://n/a", formats=["iceberg"]), topic("b")),
    )
    entries_df = Services(Inputs(spark, landing.path)).listings.entries
    validated_df = topics.validate_topics(
        entries_df, schemes=["hdfs://"], formats=["DELTA", "ICEBERG"]
    )
    desired_df = topics.build_descriptors(validated_df)
    assert collect_sorted_rows(desired_df, "table_name", "table_format") == [
        ("a", "ICEBERG")
    ]


def test_sync_persists_changes_and_is_idempotent(spark, landing, tmp_path):
    landing.add("sync_scopes", make_scope())
    running_topics = [topic(name) for name in ("new", "moved", "same", "held")]
    landing.add(
        "topic_pages",
        make_topic_page(*running_topics, topic("paused", phase="SUSPENDED")),
    )
    landing.add(
        "catalog_tables",
        table("moved", "s3://b/moved/"),
        table("same"),
        table("paused"),
        table("held", "by hand", kind="MANAGED"),
        table("odd.name"),
        table("elsewhere", schema="default"),
    )

    assert collect_sorted_rows(
        runs.sync_tables(spark, landing.path, tmp_path), "table_name", "outcome"
    ) == [
        ("held", "blocked"),
        ("moved", "updated"),
        ("new", "added"),
        ("paused", "removed"),
        ("same", "unchanged"),
    ]
    skipped_topics = read_output_table(tmp_path, "skipped_topics")
    assert collect_sorted_rows(skipped_topics, "topic_name", "reject_reason") == [
        ("paused", "not_running")
    ]
    after_first_run = collect_sorted_rows(read_registry(spark, landing, tmp_path))
    names = [row[1] for row in after_first_run]
    assert names == ["elsewhere", "held", "moved", "new", "odd.name", "same"]

    runs.sync_tables(spark, landing.path, tmp_path)
    assert (
        collect_sorted_rows(read_registry(spark, landing, tmp_path)) == after_first_run
    )
    assert collect_sorted_rows(
        read_output_table(tmp_path, "table_changes"), "table_name", "action"
    ) == [("held", "add")]
    dry_run_df = tables.diff_tables(spark, landing.path, state_dir=tmp_path / "state")
    assert collect_sorted_rows(
        registry.filter_pending_changes(dry_run_df), "table_name"
    ) == [("held",)]


def test_empty_listing_removes_tables_but_failed_listing_does_not(
    spark, landing, tmp_path
):
    names = ["empty", "broken", "silent"]
    landing.add("sync_scopes", *[make_scope(name, name) for name in names])
    landing.add("catalog_tables", *[table("t", schema=name) for name in names])
    landing.add(
        "topic_pages",
        make_topic_page(cluster="empty"),
        make_topic_page(cluster="broken", snapshot=1),
        make_page('{"data": [', cluster="broken", snapshot=2),
    )
    result_df = runs.sync_tables(spark, landing.path, tmp_path)
    assert collect_sorted_rows(result_df, "schema_name", "outcome") == [
        ("empty", "removed")
    ]
    assert collect_sorted_rows(
        read_output_table(tmp_path, "failed_listings"), "schema_name", "status"
    ) == [
        ("broken", "corrupt"),
        ("silent", "no_pages"),
    ]


def test_topic_deduplication_keeps_last_eligible_entry(spark, landing):
    landing.add("sync_scopes", make_scope())
    landing.add(
        "topic_pages",
        make_topic_page(topic("x"), topic("a", "s3://b/1"), more=True),
        make_topic_page(
            topic("a", "s3://b/2"), topic("a", "s3://b/3", phase="FAILED"), page_no=1
        ),
    )
    desired_df = listings.build_descriptors(spark, landing.path)
    assert collect_sorted_rows(desired_df, "full_name", "location") == [
        ("s.a", "s3://b/2"),
        ("s.x", "s3://b/x"),
    ]


def test_inventory_sync_reregisters_tables_with_changed_columns(
    spark, landing, tmp_path
):
    landing.add("sync_scopes", make_scope(mode="inventory"))
    landing.add(
        "catalog_tables", table("a", cols=columns("x", "y")), table("b", cols=[])
    )
    landing.add(
        "source_tables",
        (1, "s", "a", "s3://b/a", "delta", columns("y", "x")),
        (2, "s", "b", "s3://b/b", "DELTA", None),
        (3, "s", "b", "ftp://b/b", "DELTA", None),
    )
    result_df = runs.sync_inventory(spark, landing.path, tmp_path)
    assert collect_sorted_rows(result_df, "table_name", "action") == [
        ("a", "update"),
        ("b", "unchanged"),
    ]
    finding = {"problem": "location", "column_no": 0, "bad_value": "ftp://b/b"}
    quarantined_entries = read_output_table(tmp_path, "quarantined_entries")
    assert collect_sorted_rows(quarantined_entries, "entry_id", "findings") == [
        (3, [finding])
    ]

    rerun_df = runs.sync_inventory(spark, landing.path, tmp_path)
    assert collect_sorted_rows(rerun_df, "action") == [("unchanged",)] * 2


def test_storage_sync_uses_latest_metadata_and_skips_invalid_tables(
    spark, landing, tmp_path
):
    field = {"id": 1, "name": "id", "type": "long", "required": True}
    metadata_json = json.dumps({"schemas": [{"schema-id": 0, "fields": [field]}]})
    metadata_by_key = {
        iceberg_key("lake/s/a", 9): "{}",
        iceberg_key("lake/s/a", 10): metadata_json,
        iceberg_key("lake/s/cut", 1): metadata_json,
        iceberg_key("lake/s/cut", 2): metadata_json[:-1],
        iceberg_key("lake/s/odd.name", 1): metadata_json,
        iceberg_key("warehouse/s/outside", 1): metadata_json,
    }
    landing.add("sync_scopes", make_scope(mode="storage", bucket="s3://b"))
    keys = [*metadata_by_key, iceberg_key("lake/s/lost", 1)]
    landing.add(
        "storage_objects", *[("s3://b", key, 1, timestamp_at(0)) for key in keys]
    )
    landing.add(
        "metadata_files",
        *[("s3://b", key, body) for key, body in metadata_by_key.items()],
    )

    result_df = runs.sync_from_storage(spark, landing.path, tmp_path, prefix="lake")
    assert collect_sorted_rows(result_df) == [
        ("s", "a", "add", None, "s3://b/lake/s/a", 10, 1)
    ]
    assert collect_sorted_rows(
        read_output_table(tmp_path, "skipped_tables"), "table_name", "skip_reason"
    ) == [
        ("cut", "unreadable_document"),
        ("lost", "missing_document"),
        ("odd.name", "unsafe_name"),
    ]
    assert collect_sorted_rows(
        read_registry(spark, landing, tmp_path), "table_format"
    ) == [("ICEBERG",)]
    rerun_df = runs.sync_from_storage(spark, landing.path, tmp_path, prefix="lake/")
    assert collect_sorted_rows(rerun_df, "action") == [("unchanged",)]


def test_table_script_orders_statements_and_escapes_locations(
    spark_at_scale, landing, tmp_path
):
    landing.add("sync_scopes", make_scope())
    landing.add("topic_pages", make_topic_page(topic("b", "s3://it's\\x"), topic("z")))
    landing.add("catalog_tables", table("a"), table("b"))
    tables.export_table_script(
        spark_at_scale, landing.path, tmp_path, catalog_name="main"
    )
    create_sql = "CREATE TABLE IF NOT EXISTS `main`.`s`.`{0}` USING DELTA LOCATION '{1}' COMMENT '{1}'"
    assert to_tuples(
        read_output_table(tmp_path, "table_script"), "statement_no", "statement"
    ) == [
        (1, create_sql.format("z", "s3://b/z")),
        (2, "DROP TABLE IF EXISTS `main`.`s`.`b`"),
        (3, create_sql.format("b", "s3://it''s\\\\x")),
        (4, "DROP TABLE IF EXISTS `main`.`s`.`a`"),
    ]


def test_scripts_execute_on_spark_catalog_and_preserve_data(spark, tmp_path):
    location = str(tmp_path / "it's here")
    spark.createDataFrame([("kept",)], "note string").write.parquet(location)
    desired_df = spark.createDataFrame(
        [("default", "replayed", location, "PARQUET", columns("note"))],
        "schema_name string, table_name string, location string, table_format string, "
        f"table_columns {COLUMN_LIST_TYPE}",
    )

    def apply_table_changes(changes_df):
        script_df = scripts.table_script(changes_df, "spark_catalog")
        for _, statement in collect_sorted_rows(script_df, "statement_no", "statement"):
            spark.sql(statement)

    apply_table_changes(
        registry.diff_tables(
            desired_df, desired_df.withColumn("location", F.lit("old"))
        )
    )
    assert collect_sorted_rows(spark.table("replayed")) == [("kept",)]
    assert spark.catalog.getTable("replayed").description == location

    def apply_tag_changes(*changes):
        schema = ["schema_name", "table_name", "tag_key", "action", "new_value"]
        changes_df = spark.createDataFrame(
            [("default", "replayed", *row) for row in changes], schema
        )
        script_df = scripts.tag_script(changes_df, "spark_catalog", TAGS_AS_PROPERTIES)
        for (statement,) in collect_sorted_rows(script_df, "statement"):
            spark.sql(statement)
        return dict(collect_sorted_rows(spark.sql("SHOW TBLPROPERTIES replayed")))

    properties = apply_tag_changes(("owner", "add", "o'n\\e"), ("PII", "add", "true"))
    assert properties == {"tag.owner": "o'n\\e", "tag.PII": "true"}
    assert apply_tag_changes(("owner", "unset", None), ("PII", "update", "")) == {
        "tag.PII": ""
    }

    apply_table_changes(registry.diff_tables(desired_df.limit(0), desired_df))
    assert not spark.catalog.tableExists("replayed")
    assert collect_sorted_rows(spark.read.parquet(location)) == [("kept",)]


def test_shared_schema_is_reported_without_duplicating_rows(spark, landing):
    landing.add(
        "sync_scopes",
        make_scope("c", mode="inventory"),
        make_scope("d", mode="inventory"),
    )
    landing.add("catalog_tables", table("t"))
    problems = collect_sorted_rows(
        tables.audit_scopes(spark, landing.path), "cluster_id", "problem"
    )
    assert problems == [("c", "shared_schema"), ("d", "shared_schema")]
    assert collect_sorted_rows(
        tables.scan_registry(spark, landing.path), "table_name"
    ) == [("t",)]


def test_response_with_trailing_text_removes_no_tables(plain_spark, landing):
    landing.add("sync_scopes", make_scope())
    landing.add("catalog_tables", table("t"))
    # Synthetic response: the start of an empty listing, followed by a proxy error page.
    landing.add("topic_pages", make_page('{}],"closed":true} <html>502'))
    assert tables.diff_tables(plain_spark, landing.path).isEmpty()


def test_table_removal_in_shared_schema_requires_all_listings_to_succeed(
    spark, landing, tmp_path
):
    def get_actions():
        return dict(
            collect_sorted_rows(
                tables.diff_tables(spark, landing.path), "table_name", "action"
            )
        )

    landing.add("sync_scopes", make_scope("c"), make_scope("d"))
    landing.add("catalog_tables", table("of_c"), table("of_d"), table("stray"))
    landing.add(
        "topic_pages",
        make_topic_page(topic("of_c"), topic("new")),
        make_page(None, "d", ok=False),
    )
    assert get_actions() == {"of_c": "unchanged", "new": "add"}
    assert (
        snapshots.reconcile_stream(spark, landing.path, tmp_path / "state").count() == 4
    )
    landing.add("topic_pages", make_topic_page(topic("of_d"), cluster="d", snapshot=2))
    assert get_actions() == {
        "of_c": "unchanged",
        "of_d": "unchanged",
        "new": "add",
        "stray": "remove",
    }
