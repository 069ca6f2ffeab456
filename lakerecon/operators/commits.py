"""Extract commits from bucket listings and notifications and compare them with the registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerecon.functions import statements
from lakerecon.functions.locations import (
    commit_folder,
    commit_format,
    commit_version,
    is_commit_file,
    strip_trailing_slashes,
)
from lakerecon.functions.times import seconds_between
from lakerecon.model import DEFAULT_CATALOG, DELTA, ICEBERG, TABLE_KEY
from lakerecon.scaling.joins import skew_safe_join
from lakerecon.scaling.keyed import union_by_name
from lakerecon.scaling.ordered import agg_following, with_running_values
from lakerecon.sources.scratch import materialize

CREATED = "created"
REMOVED = "removed"

# Initial commit version for each table format.
FIRST_DELTA_VERSION = 0
FIRST_ICEBERG_VERSION = 1


def filter_commit_files(
    objects: DataFrame, table_format: str | None = None
) -> DataFrame:
    """Keep rows whose ``object_key`` is a commit file, optionally limited to one table format.

    Adds the ``location``, ``table_format``, ``version`` and ``is_first`` columns.
    """
    key = F.col("object_key")
    if table_format:
        objects = objects.filter(commit_format(key) == table_format)
    first_version = F.when(
        F.col("table_format") == DELTA, FIRST_DELTA_VERSION
    ).otherwise(FIRST_ICEBERG_VERSION)
    return (
        objects.filter(is_commit_file(key))
        .withColumns(
            {
                "location": F.concat_ws("/", "bucket_uri", commit_folder(key)),
                "table_format": commit_format(key),
                "version": commit_version(key),
            }
        )
        .withColumn("is_first", F.col("version") == first_version)
    )


def filter_commit_notifications(
    events: DataFrame, table_format: str | None = None
) -> DataFrame:
    """Keep creation events for commit files, including duplicate deliveries."""
    return filter_commit_files(
        events.filter(F.col("event_type") == CREATED), table_format
    )


def deduplicate_commit_events(
    events: DataFrame, table_format: str | None = None
) -> DataFrame:
    """Return one row per commit event, dropping duplicate deliveries."""
    return (
        filter_commit_notifications(events, table_format)
        .select(
            "event_id", "location", "table_format", "version", "is_first", "event_time"
        )
        .distinct()
    )


def compute_registration_lag(
    registered_tables: DataFrame, commits: DataFrame
) -> DataFrame:
    """Compute the lag from each table's first commit to its registration.

    The lag is negative if the table was registered before that commit. If the first commit was
    rewritten, its latest write is used.
    """
    first_commits = (
        commits.filter("is_first")
        .groupBy("location", "table_format")
        .agg(
            F.count("*").alias("first_writes"),
            F.max("event_time").alias("first_commit_at"),
        )
    )
    tables = registered_tables.select(
        *TABLE_KEY,
        strip_trailing_slashes("location").alias("location"),
        "table_format",
        "created_at",
    )
    lag = seconds_between("first_commit_at", "created_at")
    return skew_safe_join(tables, first_commits, ["location", "table_format"]).select(
        *TABLE_KEY,
        "first_writes",
        "first_commit_at",
        lag.alias("lag_seconds"),
        (lag < 0).alias("premature"),
    )


def plan_refreshes(
    registered_tables: DataFrame,
    commits: DataFrame,
    catalog_name: str = DEFAULT_CATALOG,
) -> DataFrame:
    """Build a refresh statement for each Iceberg table with commits since its last refresh.

    Tables and commits are unioned into one timeline per location, and each table aggregates the
    rows that follow it. A join would pair every commit with every table at the same location.
    """
    is_iceberg = F.col("table_format") == ICEBERG
    tables = registered_tables.filter(is_iceberg).select(
        *TABLE_KEY,
        strip_trailing_slashes("location").alias("location"),
        F.coalesce("altered_at", "created_at").alias("at"),
        F.lit(True).alias("is_table"),
    )
    oldest_refreshes = tables.groupBy("location").agg(
        F.min("at").alias("oldest_refresh")
    )
    writes = commits.filter(is_iceberg).select("location", "version", "event_time")
    writes = skew_safe_join(writes, oldest_refreshes, ["location"]).filter(
        "event_time > oldest_refresh"
    )
    writes = materialize(writes.drop("oldest_refresh"))
    # A version's latest write determines whether it is pending, so rewritten versions count once.
    versions = writes.groupBy("location", "version").agg(
        F.max("event_time").alias("at")
    )
    write_times = writes.select(
        "location", F.col("event_time").alias("at"), "event_time"
    ).distinct()

    timeline = with_running_values(
        union_by_name(tables, versions, write_times).fillna({"is_table": False}),
        ["location"],
        ["at", "is_table", "version", *TABLE_KEY],
        versions_behind=agg_following(F.sum, F.col("version").isNotNull().cast("int")),
        newest_version=agg_following(F.max, "version"),
        stale_since=agg_following(F.min, "event_time"),
    )
    refresh_sql = statements.refresh_table(statements.qualified_table(catalog_name))
    return timeline.filter(F.col("is_table") & (F.col("versions_behind") > 0)).select(
        *TABLE_KEY,
        "versions_behind",
        "newest_version",
        "stale_since",
        refresh_sql.alias("statement"),
    )
