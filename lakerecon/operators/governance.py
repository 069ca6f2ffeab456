"""Catalog tag audits: sensitive tag gaps, coverage and cardinality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerecon.functions.names import fold_case
from lakerecon.model import TABLE_KEY, TAG_KEY
from lakerecon.operators.history import get_tag_observations, detect_tag_value_changes
from lakerecon.operators.pages import is_complete
from lakerecon.operators.summaries import count_owned_and_foreign
from lakerecon.operators.tags import stored_value
from lakerecon.scaling.joins import skew_safe_join
from lakerecon.scaling.keyed import keep_last, union_by_name

# Tag keys that mark personal or sensitive data, matched case-insensitively.
SENSITIVE_KEYS = ("PII", "Sensitive")

# 2^14 HyperLogLog buckets give a standard error of 0.8%, and stay sparse for rare keys.
SKETCH_BITS = 14


def find_sensitive_tag_gaps(
    entities: DataFrame,
    snapshots: DataFrame,
    registered_tables: DataFrame,
    tags: DataFrame,
    sensitive_keys: Sequence[str] = SENSITIVE_KEYS,
) -> DataFrame:
    """Find sensitive source tags that are missing or have a different value on a registered table.

    Uses each cluster's latest complete fetch even if a newer one failed, because gaps remain
    unresolved during an outage and still need to be reported.
    """

    def is_sensitive(key: Column | str) -> Column:
        return fold_case(key).isin([name.lower() for name in sensitive_keys])

    sensitive_tags = F.filter("tags", lambda tag: is_sensitive(tag.tag_key))
    observations = get_tag_observations(entities).withColumn("tags", sensitive_tags)
    changes = detect_tag_value_changes(observations, snapshots)
    source_tags = keep_last(changes, TAG_KEY, ["snapshot_id"]).filter(
        F.col("new_value").isNotNull()
    )
    catalog_tags = tags.filter(is_sensitive("tag_key")).select(
        *TAG_KEY, stored_value().alias("catalog_value")
    )
    gaps = (
        source_tags.join(registered_tables, TABLE_KEY, "left_semi")
        .join(catalog_tags, TAG_KEY, "left")
        .filter(~F.col("catalog_value").eqNullSafe(F.col("new_value")))
    )
    fetch_status = snapshots.groupBy("cluster_id").agg(
        F.max_by(~is_complete(), "snapshot_id").alias("fetch_failing")
    )
    return skew_safe_join(gaps, fetch_status, ["cluster_id"]).select(
        *TAG_KEY,
        F.when(F.col("catalog_value").isNull(), "missing")
        .otherwise("different")
        .alias("gap"),
        F.col("new_value").alias("source_value"),
        "catalog_value",
        F.col("fetched_at").alias("source_since"),
        "fetch_failing",
    )


def tag_coverage_rollup(tables: DataFrame, tags_with_ownership: DataFrame) -> DataFrame:
    """Compute tag coverage per schema, per environment and in total.

    ``tags_with_ownership`` holds the tables' tags, flagged by ``mark_owned``. Both inputs must
    include ``environment_id``.
    """
    group_cols = ["environment_id", "schema_name"]
    metric_cols = ["table_count", "tagged_count", "owned_tags", "foreign_tags"]
    schema_counts = (
        count_owned_and_foreign(tables, tags_with_ownership)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("table_count"),
            F.count_if(F.col("owned_tags") + F.col("foreign_tags") > 0).alias(
                "tagged_count"
            ),
            F.sum("owned_tags").alias("owned_tags"),
            F.sum("foreign_tags").alias("foreign_tags"),
        )
    )
    facts = union_by_name(
        schema_counts, tags_with_ownership.select(*group_cols, "tag_key").distinct()
    )

    level = F.col("level")
    facts_by_level = facts.withColumn(
        "level", F.explode(F.lit(["schema", "environment", "total"]))
    )
    # Unlike a rollup, this produces a total row even when the input is empty.
    empty_total = tables.sparkSession.range(0, 1, 1, 1).select(
        F.lit("total").alias("level")
    )
    return (
        union_by_name(facts_by_level, empty_total)
        .groupBy(
            level,
            F.when(level != "total", F.col("environment_id")).alias("environment_id"),
            F.when(level == "schema", F.col("schema_name")).alias("schema_name"),
        )
        .agg(
            *[F.zeroifnull(F.sum(name)).alias(name) for name in metric_cols],
            F.count_distinct("tag_key").alias("distinct_keys"),
        )
        .withColumn("coverage", F.try_divide("tagged_count", "table_count"))
    )


def approx_tag_cardinality(tags: DataFrame) -> DataFrame:
    """Return each tag key's exact table count and approximate distinct value and schema counts."""

    def estimate_distinct(column: Column | str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(column), SKETCH_BITS))

    return tags.groupBy("tag_key").agg(
        F.count("*").alias("table_count"),
        estimate_distinct(stored_value()).alias("value_count"),
        estimate_distinct("schema_name").alias("schema_count"),
    )
