"""Validate topic listings and derive the desired catalog tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerecon.functions.documents import list_length
from lakerecon.functions.locations import LAKE_SCHEMES, has_lake_scheme
from lakerecon.functions.names import is_safe_name
from lakerecon.model import (
    DELTA,
    ICEBERG,
    LISTING_ORDER,
    RUNNING,
    SUPPORTED_FORMATS,
    TABLE_KEY,
)
from lakerecon.scaling.keyed import keep_last

BAD_FORMAT = "bad_format"

# Formats supported by each target catalog type, in order of preference.
TARGET_FORMATS = {
    "delta_only": [DELTA],
    "iceberg_only": [ICEBERG],
    "iceberg_first": [ICEBERG, DELTA],
}


def _listed_formats() -> Column:
    """Return an entry's table formats, defaulting to Delta if none are listed."""
    listed = F.col("table_formats")
    return F.when(list_length(listed) > 0, listed).otherwise(F.lit([DELTA]))


def resolve_formats(
    topics: DataFrame, supported: Sequence[str] = SUPPORTED_FORMATS
) -> DataFrame:
    """Add ``table_format`` (Delta if listed, else the first format) and a ``supported`` flag."""
    formats = _listed_formats()
    resolved = F.when(F.array_contains(formats, DELTA), DELTA).otherwise(
        F.upper(F.get(formats, 0))
    )
    return topics.withColumn("table_format", resolved).withColumn(
        "supported", F.col("table_format").isin(*supported).eqNullSafe(True)
    )


def validate_topics(
    topics: DataFrame,
    schemes: Sequence[str] = LAKE_SCHEMES,
    formats: Sequence[str] = SUPPORTED_FORMATS,
) -> DataFrame:
    """Add the resolved format and ``reject_reason`` (the first failed check, or null if valid).

    A topic must be running, because registering a table before its first commit makes the catalog
    write its own transaction log, which corrupts the table.
    """
    reject_reason = (
        F.when(F.coalesce("location", F.lit("")) == "", "no_location")
        .when(~has_lake_scheme("location", schemes), "bad_scheme")
        .when(~is_safe_name("topic_name"), "unsafe_name")
        .when(~F.col("phase").eqNullSafe(RUNNING), "not_running")
        .when(~F.col("supported"), BAD_FORMAT)
    )
    return resolve_formats(topics, formats).withColumn("reject_reason", reject_reason)


def is_eligible() -> Column:
    """Return a predicate for entries that passed validation and can be registered."""
    return F.col("reject_reason").isNull()


def build_descriptors(validated_topics: DataFrame) -> DataFrame:
    """Build the desired tables from the last eligible listing entry per schema and table name.

    ``validated_topics`` must contain one listing per cluster, with its scope's ``schema_name``.
    """
    entries = validated_topics.filter(is_eligible()).select(
        "schema_name",
        F.col("topic_name").alias("table_name"),
        "cluster_id",
        "location",
        "table_format",
        *LISTING_ORDER,
    )
    return keep_last(entries, TABLE_KEY, [*LISTING_ORDER, "cluster_id"]).select(
        *TABLE_KEY,
        F.concat_ws(".", *TABLE_KEY).alias("full_name"),
        "cluster_id",
        "location",
        "table_format",
    )


def route_formats(
    validated_topics: DataFrame, targets: Mapping[str, Sequence[str]] = TARGET_FORMATS
) -> DataFrame:
    """Return the desired tables for each target catalog, in its preferred available format."""
    preferences = F.array(
        *[
            F.struct(F.lit(target).alias("target"), F.lit(list(formats)).alias("takes"))
            for target, formats in targets.items()
        ]
    )
    compatible = F.filter(
        "takes", lambda table_format: F.array_contains("offers", table_format)
    )
    routed = (
        validated_topics.filter(is_eligible() | (F.col("reject_reason") == BAD_FORMAT))
        .withColumn(
            "offers", F.transform(_listed_formats(), lambda name: F.upper(name))
        )
        .select("*", F.inline(preferences))
        .select(
            "target",
            "schema_name",
            F.col("topic_name").alias("table_name"),
            F.get(compatible, 0).alias("table_format"),
            "location",
            *LISTING_ORDER,
        )
        .filter(F.col("table_format").isNotNull())
    )
    return keep_last(routed, ["target", *TABLE_KEY], LISTING_ORDER).drop(*LISTING_ORDER)
