"""Tests that skew-safe operators match naive results and spread hot keys across partitions."""

from itertools import groupby
from operator import itemgetter
from random import Random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakerecon.scaling import ordered
from lakerecon.scaling.components import connected_components
from lakerecon.scaling.joins import skew_safe_join
from lakerecon.scaling.keyed import keep_last
from tests.support.results import collect_sorted_rows


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def create_skewed_df(spark):
    key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    return spark.range(30_000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_matches_standard_join(spark_at_scale, how):
    keys = (
        ["hot"] * 300 + ["unknown"] * 200 + [None] * 100 + [f"k{n}" for n in range(50)]
    )
    skewed_df = spark_at_scale.createDataFrame(
        list(enumerate(keys)) * 2, "n int, key string"
    )
    lookup_df = spark_at_scale.createDataFrame(
        [("hot", 1), ("hot", 2), ("k7", 3), ("unused", 4), (None, 5)],
        "key string, value int",
    )
    assert collect_sorted_rows(
        skew_safe_join(skewed_df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))


def test_skew_safe_join_distributes_hot_key_between_aggregations_on_join_key(
    spark_at_scale,
):
    skewed_df = create_skewed_df(spark_at_scale).withColumn("payload", F.xxhash64("id"))
    lookup_df = skewed_df.groupBy("key").count()

    def max_task_fraction(joined_df):
        tasks_df = joined_df.select(
            "key", "payload", F.spark_partition_id().alias("task")
        )
        sizes_df = tasks_df.groupBy("key", "task").agg(
            F.count_if(F.col("payload") != 0).alias("size")
        )
        return sizes_df.agg(F.max("size")).first()[0] / skewed_df.count()

    assert max_task_fraction(skewed_df.join(lookup_df, "key")) > 0.9
    assert max_task_fraction(skew_safe_join(skewed_df, lookup_df, ["key"])) < 0.6


def test_skew_safe_join_matches_int_and_long_keys(spark_at_scale):
    int_keys_df = spark_at_scale.range(50).select(F.col("id").cast("int"))
    assert skew_safe_join(spark_at_scale.range(50), int_keys_df, ["id"]).count() == 50


def test_skew_safe_join_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="full"):
        skew_safe_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("blocks", [1, 2, 25])
def test_running_values_match_reference_for_any_partition_count(spark, blocks):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", blocks)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(blocks)
    records = [
        (
            rng.choice(["hot"] * 4 + ["a", "z", f"s{n}"]),
            n,
            rng.choice([None, None, n % 17]),
        )
        for n in range(200)
    ]
    result_df = ordered.with_running_values(
        session.createDataFrame(records, "name string, n int, value int"),
        ["name"],
        ["n"],
        total=ordered.agg_preceding(F.sum, "value"),
        highest=ordered.agg_preceding(F.max, "value"),
        lowest=ordered.agg_following(F.min, "value"),
        previous=ordered.previous_row("value"),
        next=ordered.next_row("value"),
    )

    def agg_non_null(agg_func, values):
        non_null = [value for value in values if value is not None]
        return agg_func(non_null) if non_null else None

    expected = []
    for _, group in groupby(sorted(records), itemgetter(0)):
        group_records = list(group)
        values = [value for _, _, value in group_records]
        for index, record in enumerate(group_records):
            preceding = values[:index]
            following = values[index + 1 :]
            previous_row = {"value": preceding[-1]} if preceding else None
            next_row = {"value": following[0]} if following else None
            aggregates = (
                agg_non_null(sum, preceding),
                agg_non_null(max, preceding),
                agg_non_null(min, following),
            )
            expected.append((*record, *aggregates, previous_row, next_row))
    assert collect_sorted_rows(result_df) == expected


def test_number_rows_distributes_hot_key_across_partitions(spark_at_scale):
    numbered_df = ordered.number_rows(
        create_skewed_df(spark_at_scale), ["key"], ["id"], "number"
    )
    assert max_partition_fraction(numbered_df.filter("number > 0")) < 0.5
    hot_key_rows = collect_sorted_rows(numbered_df.filter("key = 0"), "id", "number")
    assert [number for _, number in hot_key_rows] == list(
        range(1, len(hot_key_rows) + 1)
    )


def test_keep_last_preserves_nulls_in_latest_row(spark):
    records = [("a", 1, "old"), ("a", 2, None), ("a", 2, None), ("b", 0, "only")]
    df = spark.createDataFrame(records, "key string, n int, value string")
    assert collect_sorted_rows(keep_last(df, ["key"], ["n"])) == [
        ("a", 2, None),
        ("b", 0, "only"),
    ]


SHUFFLED_VALUES = Random(3).sample(range(150), 150)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(links=st.lists(st.tuples(st.integers(0, 25), st.integers(0, 25)), max_size=30))
@example(links=list(zip(SHUFFLED_VALUES, SHUFFLED_VALUES[1:], strict=False)))
@example(links=[(n, 999) for n in range(200)])
def test_connected_components_match_naive_set_merging(spark, links):
    components = []
    for link in links:
        overlapping = [nodes for nodes in components if nodes & set(link)]
        components = [nodes for nodes in components if nodes not in overlapping] + [
            set(link).union(*overlapping)
        ]
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]

    result_df = connected_components(
        spark.createDataFrame(links, "node int, neighbour int")
    )
    assert collect_sorted_rows(result_df) == sorted(expected)
