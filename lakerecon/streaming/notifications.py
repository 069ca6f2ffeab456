"""Streaming jobs that maintain refresh requests, column lists and the object inventory."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerecon.functions.times import period_start
from lakerecon.model import ICEBERG, OBJECT_KEY
from lakerecon.operators import commits, iceberg
from lakerecon.scaling.joins import skew_safe_join
from lakerecon.scaling.keyed import keep_last, union_by_name, to_upserts
from lakerecon.sources.inputs import Inputs
from lakerecon.sources.scratch import materialize
from lakerecon.sources.state import StoredTable, VersionedTables
from lakerecon.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    run_stream,
    upsert_streaming_aggregate,
)

REFRESH_REQUESTS = StoredTable(
    "refresh_requests",
    ("location", "window_start"),
    "location string, window_start timestamp, commit_count bigint, newest_version bigint",
)
COLUMN_LISTS = StoredTable(
    "column_lists",
    ("location",),
    """location string, version bigint, object_key string, column_list string,
    schema_changed boolean""",
)
# Parsed metadata files. column_list is null for unreadable files.
DOCUMENTS = StoredTable(
    "parsed_documents",
    tuple(OBJECT_KEY),
    "bucket_uri string, object_key string, column_list string",
)
UNREADABLE_COMMITS = StoredTable(
    "unreadable_commits",
    ("event_id",),
    "event_id bigint, bucket_uri string, object_key string, skip_reason string",
)
# Deleted objects are kept as tombstones so that a late creation event cannot restore them.
OBJECT_INVENTORY = StoredTable(
    "object_inventory",
    tuple(OBJECT_KEY),
    """bucket_uri string, object_key string, size_bytes bigint, modified_at timestamp,
    event_id bigint, is_removed boolean""",
)

REFRESH_WINDOW = timedelta(minutes=5)


def refresh_on_commit(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate Iceberg commits into at most one refresh request per table per 5-minute window."""
    inputs = Inputs(spark, input_dir)
    store = VersionedTables(spark, state_dir)
    events = inputs.stream("storage_events", pace.files_per_batch)
    requests = (
        commits.filter_commit_notifications(events, ICEBERG)
        .select("event_id", "location", "version", "event_time")
        .dropDuplicates(["event_id"])
        .groupBy(
            "location", period_start("event_time", REFRESH_WINDOW).alias("window_start")
        )
        .agg(
            F.count("*").alias("commit_count"), F.max("version").alias("newest_version")
        )
    )
    return upsert_streaming_aggregate(
        "refresh_on_commit", requests, REFRESH_REQUESTS, store, pace
    )


def track_schemas_stream(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update each Iceberg table's column list from its commit notifications.

    Each metadata file is parsed once, on arrival. Commits whose metadata file is unreadable or has
    not arrived yet are quarantined in ``unreadable_commits``.
    """
    inputs = Inputs(spark, input_dir)
    store = VersionedTables(spark, state_dir)

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        deduplicated_df = materialize(batch_df.distinct())
        is_commit = F.col("event_id").isNotNull()
        new_commits = deduplicated_df.filter(is_commit).drop("column_list")
        new_documents = deduplicated_df.filter(~is_commit).select(
            *OBJECT_KEY, "column_list"
        )
        stored_documents = store.matching(DOCUMENTS, new_commits, OBJECT_KEY)
        known_documents = (
            union_by_name(new_documents, stored_documents)
            .distinct()
            .withColumn("found", F.lit(True))
        )
        enriched_commits = materialize(
            skew_safe_join(new_commits, known_documents, OBJECT_KEY, "left")
        )

        readable_commits = enriched_commits.dropna(subset="column_list")
        unreadable_commits = enriched_commits.filter(F.col("column_list").isNull())
        skipped_commits = unreadable_commits.withColumn(
            "skip_reason", iceberg.skip_reason("column_list")
        )
        stored_column_lists = store.matching(
            COLUMN_LISTS, readable_commits, COLUMN_LISTS.key
        )
        store.commit(
            merge={
                DOCUMENTS: to_upserts(new_documents),
                COLUMN_LISTS: to_upserts(
                    _merge_latest_column_lists(readable_commits, stored_column_lists)
                ),
                UNREADABLE_COMMITS: to_upserts(skipped_commits),
            }
        )

    events = inputs.stream("storage_events", pace.files_per_batch)
    commit_events = commits.filter_commit_notifications(events, ICEBERG)
    documents = iceberg.with_current_fields(inputs.stream("metadata_files"))
    combined_stream = union_by_name(
        commit_events.select("event_id", *OBJECT_KEY, "location", "version"),
        documents.select(
            *OBJECT_KEY, iceberg.format_column_list("fields").alias("column_list")
        ),
    )
    run_stream("track_schemas", combined_stream, merge_batch, store, pace)
    return store.read(COLUMN_LISTS).drop("object_key")


def _merge_latest_column_lists(documents: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Merge new and stored column lists, keeping each table's highest version in any arrival order."""
    new_df = documents.select("location", "version", "object_key", "column_list")
    lists_differ = F.min("column_list") != F.max("column_list")
    has_changed = (lists_differ | (F.count_if("schema_changed") > 0)).alias(
        "has_changed"
    )
    latest_df = keep_last(
        union_by_name(new_df, stored_df),
        ["location"],
        ["version", "object_key"],
        has_changed,
    )
    return latest_df.withColumn("schema_changed", F.col("has_changed"))


def object_inventory_stream(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update the object inventory from storage notifications to avoid relisting buckets.

    Keeps the latest record per object. Timestamp ties are broken by the highest ``event_id``, and
    events take precedence over listing rows, whose ``event_id`` is null.
    """
    inputs = Inputs(spark, input_dir)
    store = VersionedTables(spark, state_dir)
    listing = inputs.stream("storage_objects").withColumn("is_removed", F.lit(False))
    event_type = F.col("event_type")
    object_events = (
        inputs.stream("storage_events", pace.files_per_batch)
        .filter(
            event_type.isin(commits.CREATED, commits.REMOVED)
            & F.col("object_key").isNotNull()
        )
        .select(
            *OBJECT_KEY,
            "size_bytes",
            F.col("event_time").alias("modified_at"),
            "event_id",
            (event_type == commits.REMOVED).alias("is_removed"),
        )
    )
    latest_records = keep_last(
        union_by_name(listing, object_events), OBJECT_KEY, ["modified_at", "event_id"]
    )
    inventory = upsert_streaming_aggregate(
        "object_inventory", latest_records, OBJECT_INVENTORY, store, pace
    )
    return inventory.filter(~F.col("is_removed")).drop("event_id", "is_removed")
