"""Tests that shuffles of large columns are limited and the optimized paths handle edge cases."""

import json

import pytest
from pyspark.sql import functions as F

from lakerecon.jobs import fetches, timelines
from lakerecon.scaling.ordered import number_rows
from lakerecon.sources import scratch
from tests.support.landing import (
    timestamp_at,
    make_entity,
    make_tag_page,
    iceberg_key,
    make_page,
    make_scope,
)
from tests.support.results import collect_sorted_rows
from tests.support.shuffles import (
    count_shuffled_rows,
    iter_shuffles,
    find_shuffles_by_type,
)


@pytest.fixture
def staged_plans(monkeypatch) -> list:
    """Capture each DataFrame materialized during the test, with its pre-write query plan."""
    original_write_table = scratch.write_table
    captured_dfs = []

    def write_table_spy(df, path):
        captured_dfs.append(df)
        return original_write_table(df, path)

    monkeypatch.setattr(scratch, "write_table", write_table_spy)
    return captured_dfs


@pytest.fixture(params=["spark", "spark_at_scale"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def odd_fetches(landing):
    # All responses are synthetic, including the truncated one.
    first_page = make_tag_page(
        make_entity("t", "Old"),
        make_entity("t", "PII", None, "", owner="a", unset=None),
        make_entity("t", "--"),
        {"qualifiedName": None, "tags": ["PII"]},
        None,
    )
    landing.add("sync_scopes", make_scope(), make_scope(), make_scope(None, "nameless"))
    landing.add("tag_pages", first_page)
    landing.add(
        "tag_pages",
        first_page,
        make_page(None, snapshot=2),
        make_tag_page(
            make_entity("t", "PII", owner="b"), make_entity("u", "PII."), snapshot=4
        ),
        make_tag_page(snapshot=5),
        make_tag_page(make_entity("t", "PII", owner="b"), snapshot=7),
        make_page('{"data": {"kafka_topic": [', snapshot=8),
        make_tag_page(make_entity("t", "PII", owner="b"), make_entity("u"), snapshot=9),
        make_tag_page(make_entity("t", "Late"), snapshot=10, page_no=1),
        make_tag_page(make_entity("t", "Stray", cluster="unknown"), cluster="unknown"),
        make_tag_page(make_entity("t", "Stray"), cluster=None),
    )
    return landing.path


def test_tag_arrays_are_shuffled_twice(spark_at_scale, odd_fetches, staged_plans):
    timelines.tag_history(spark_at_scale, odd_fetches)
    assert len(find_shuffles_by_type("array<struct<tag_key:", *staged_plans)) == 2


def test_tag_history_handles_null_duplicate_failed_and_empty_pages(
    any_spark, odd_fetches
):
    assert collect_sorted_rows(timelines.tag_history(any_spark, odd_fetches)) == [
        ("s", "t", "PII", 1, 5, "true", timestamp_at(60), timestamp_at(300)),
        ("s", "t", "PII", 7, None, "true", timestamp_at(420), None),
        ("s", "t", "owner", 1, 4, "a", timestamp_at(60), timestamp_at(240)),
        ("s", "t", "owner", 4, 5, "b", timestamp_at(240), timestamp_at(300)),
        ("s", "t", "owner", 7, None, "b", timestamp_at(420), None),
        ("s", "u", "PII", 4, 5, "true", timestamp_at(240), timestamp_at(300)),
    ]


def test_only_groups_at_partition_boundaries_are_aggregated(spark_at_scale):
    # Half of the rows have unique keys; the rest share a hot key that spans multiple partitions.
    skewed_df = spark_at_scale.range(3000).withColumn("key", F.least("id", F.lit(1500)))
    assert (
        3000
        < count_shuffled_rows(number_rows(skewed_df, ["key"], ["id"], "number"))
        < 3020
    )


def test_number_rows_handles_null_and_duplicate_sort_keys_across_partitions(
    spark_at_scale,
):
    sort_keys = [None, None, *sorted([*range(50)] * 2)]
    records = [
        ("a", None),
        *[("hot", sort_key) for sort_key in reversed(sort_keys)],
        ("z", 1),
    ]
    df = spark_at_scale.createDataFrame(records, "name string, place int")
    assert collect_sorted_rows(number_rows(df, ["name"], ["place"], "number")) == [
        ("a", None, 1),
        *[("hot", sort_key, number) for number, sort_key in enumerate(sort_keys, 1)],
        ("z", 1, 1),
    ]
    assert (
        collect_sorted_rows(
            number_rows(df.filter("place < 0"), ["name"], ["place"], "number")
        )
        == []
    )


def commit(folder, version, *fields, bucket="s3://b") -> tuple:
    schema_fields = [
        {"id": field_id, "name": name, "type": "long"} for field_id, name in fields
    ]
    body = json.dumps({"schemas": [{"schema-id": 0, "fields": schema_fields}]})
    return bucket, iceberg_key(folder, version), body


def test_tag_bodies_are_shuffled_once_regardless_of_scope_count(
    any_spark, odd_fetches, staged_plans
):
    fetches.normalize_tag_keys(any_spark, odd_fetches)
    decoded_df = staged_plans[0]
    assert not find_shuffles_by_type("labels:array<string>", decoded_df)
    assert len(find_shuffles_by_type("body:string", decoded_df)) == 1


def test_normalize_tag_keys_handles_null_duplicate_and_empty_pages(any_spark, landing):
    def make_labelled_page(label, cluster, snapshot, page_no):
        return (
            cluster,
            snapshot,
            page_no,
            *make_tag_page(make_entity("t", label, cluster=cluster))[3:],
        )

    landing.add("sync_scopes", make_scope())
    landing.add("tag_pages", make_labelled_page("PII", "c", 1, 0))
    landing.add(
        "tag_pages",
        make_labelled_page("PII", "c", 1, 0),
        make_labelled_page("PII.", "c", 2, 0),
        make_labelled_page(None, "c", 3, 0),
        make_page(None, snapshot=4),
        make_tag_page(snapshot=5),
        make_labelled_page("Spoiled", "c", 6, 0),
        make_labelled_page("Unnumbered", "c", 6, None),
        make_labelled_page("Stray", "c", None, 0),
        make_labelled_page("Stray", None, 1, 0),
        make_labelled_page("Stray", "unknown", 1, 0),
        make_labelled_page("Stray", "unknown", 2, None),
    )
    assert collect_sorted_rows(fetches.normalize_tag_keys(any_spark, landing.path)) == [
        ("PII", "PII", None, 1, 2),
        ("PII.", "PII", None, 1, 2),
    ]
