"""Query plan tests for regressions that only matter at scale and that other tests would miss."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakerecon.jobs import runs, tables, timelines
from lakerecon.operators import entities, iceberg, manifests, pages
from lakerecon.plans.feeds import load_all_fetches
from lakerecon.scaling.joins import skew_safe_join
from lakerecon.sources.inputs import Inputs
from lakerecon.sources.scratch import materialize
from tests.support.landing import (
    timestamp_at,
    delta_key,
    make_event,
    make_topic_page,
    make_status_reading,
    topic,
)
from tests.support.results import collect_sorted_rows


@pytest.fixture
def inputs(spark, data_dir):
    return Inputs(spark, str(data_dir / "sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "decode", "condition", "parses"),
    [
        ("topic_pages", pages.decode_topic_pages, "fault IS NULL", 1),
        ("tag_pages", pages.decode_tag_pages, "fault IS NULL", 1),
        ("metadata_files", iceberg.with_current_fields, "fields IS NOT NULL", 1),
        ("tag_manifests", manifests.parse_manifests, "table_name = 't'", 1),
    ],
)
def test_filter_does_not_reparse_json(inputs, plan_of, name, decode, condition, parses):
    assert (
        plan_of(decode(inputs.read(name)).filter(condition)).count("from_json(")
        == parses
    )


def test_tag_keys_are_normalized_once_and_merged_without_shuffle(inputs, plan_of):
    entries_df = load_all_fetches(inputs).pages.selectExpr(
        "*", "posexplode(entries) AS (pos, entry)"
    )
    plan = plan_of(
        entities.merge_tags(
            entities.filter_cluster_entities(entries_df.select("*", "entry.*"))
        )
    )
    assert plan.count("regexp_replace(") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(("kept_keys", "is_broadcast"), [(10, True), (100_000, False)])
def test_skew_safe_join_broadcasts_based_on_actual_size(
    spark, plan_of, kept_keys, is_broadcast
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    # Spark's size estimate ignores the filter, so it exceeds the broadcast threshold.
    lookup_df = session.range(100_000).filter(f"id < {kept_keys}")
    joined_df = skew_safe_join(session.range(200_000), lookup_df, ["id"])
    joined_df.toArrow()
    assert ("BroadcastHashJoin" in plan_of(joined_df)) == is_broadcast


def test_small_file_with_large_arrays_is_not_broadcast(spark, plan_of):
    names = F.array_repeat(F.lit("a_long_and_very_common_column_name"), 500)
    lookup_df = materialize(spark.range(2000).withColumn("names", names))
    assert (
        sum(
            Path(file.removeprefix("file:")).stat().st_size
            for file in lookup_df.inputFiles()
        )
        < 1e5
    )
    joined_df = skew_safe_join(spark.range(10), lookup_df, ["id"])
    joined_df.toArrow()
    assert "Broadcast" not in plan_of(joined_df)


def test_registry_scan_uses_predicate_pushdown_and_column_pruning(
    spark, inputs, plan_of
):
    plan = plan_of(tables.diff_tables(spark, inputs.folder))
    assert re.search(r"PushedFilters: .*EqualTo\(table_type,EXTERNAL\)", plan)
    assert not re.search(r"ReadSchema: .*(table_columns|body)", plan)


def test_spark_job_count_is_stable_at_100x_scale(spark, data_dir):
    def count_spark_jobs(scale):
        sc = spark.sparkContext
        sc.setJobGroup(scale, "counting jobs")
        tables.diff_tables(spark, str(data_dir / scale)).toArrow()
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(scale))

    assert 0 < count_spark_jobs("sf0.1") <= count_spark_jobs("sf0.001") + 2


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_response_bodies_are_shuffled_once(request, inputs, plan_of, session):
    session_inputs = Inputs(request.getfixturevalue(session), inputs.folder)
    latest_pages_df = pages.get_latest_pages(
        session_inputs.read("tag_pages"), session_inputs.scopes()
    )
    exchanges = re.findall(
        r"\) Exchange\nInput.*", plan_of(pages.decode_tag_pages(latest_pages_df))
    )
    assert sum("body" in exchange for exchange in exchanges) == 1


def test_reconcile_without_broadcasts_materializes_few_tables(
    spark_at_scale, inputs, staged_tables
):
    runs.reconcile(spark_at_scale, inputs.folder)
    assert len(staged_tables) <= 12


def test_many_phase_intervals_and_locations_avoid_cartesian_product(
    spark, landing, staged_tables
):
    multi_location_topics = [topic("wanders", f"s3://b/f{n}") for n in range(1000)]
    shared_location_topics = [topic(f"t{n}", "s3://b/busy") for n in range(1000)]
    landing.add(
        "topic_pages", make_topic_page(*multi_location_topics, *shared_location_topics)
    )
    landing.add(
        "phase_readings",
        *[
            make_status_reading(n, "wanders", ["FAILED", "SUSPENDED"][n % 2], n)
            for n in range(2000)
        ],
        *[make_status_reading(-n - 1, f"t{n}", "FAILED", n) for n in range(1000)],
    )
    landing.add(
        "storage_events",
        *[make_event(n, delta_key(f"f{n}", 1), n) for n in range(1000)],
        *[make_event(-n - 1, delta_key("busy", n + 1), n) for n in range(1000)],
    )
    actual = collect_sorted_rows(timelines.commits_outside_running(spark, landing.path))
    assert actual == [
        *sorted(
            ("c", f"t{n}", "FAILED", 1000 - n, timestamp_at(n), timestamp_at(999))
            for n in range(1000)
        ),
        ("c", "wanders", "FAILED", 500, timestamp_at(0), timestamp_at(998)),
        ("c", "wanders", "SUSPENDED", 500, timestamp_at(1), timestamp_at(999)),
    ]
    assert max(staged_df.count() for staged_df in staged_tables) <= 10_000
