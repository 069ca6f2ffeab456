"""Detect drift caused by catalog changes made outside of sync runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerecon.model import TABLE_KEY, TAG_KEY
from lakerecon.operators.tags import stored_value
from lakerecon.scaling.keyed import union_by_name


def build_catalog_items(registry: DataFrame, tags: DataFrame) -> DataFrame:
    """Union tables and tags. Table rows have a null ``tag_key`` and their comment as ``value``."""
    return union_by_name(
        tags.select(*TAG_KEY, stored_value().alias("value")),
        registry.select(
            *TABLE_KEY, F.coalesce("table_comment", F.lit("")).alias("value")
        ),
    )


def build_drift_report(
    stored_items: DataFrame,
    exported_items: DataFrame,
    final_items: DataFrame,
    ownership: DataFrame,
) -> DataFrame:
    """Report catalog items whose exported and stored values differ, along with their final value."""
    items_by_column = {
        "stored_value": stored_items,
        "exported_value": exported_items,
        "final_value": final_items,
    }
    values = (
        union_by_name(
            *[
                items.withColumnRenamed("value", name)
                for name, items in items_by_column.items()
            ],
            ownership.withColumn("owned", F.lit(True)),
        )
        .groupBy(*TAG_KEY)
        .agg(
            *[F.max(name).alias(name) for name in items_by_column],
            (F.count("owned") > 0).alias("owned"),
        )
    )
    old_value = F.col("stored_value")
    new_value = F.col("exported_value")
    drift = (
        F.when(new_value.isNull(), "vanished")
        .when(old_value.isNull(), "appeared")
        .otherwise("changed")
    )
    return values.filter(~old_value.eqNullSafe(new_value)).select(
        *TAG_KEY, drift.alias("drift"), *items_by_column, "owned"
    )
