"""Match first-commit triggers to tables and confirm them against topic status readings.

Triggers and tables are joined on ``folder``, the location without trailing slashes.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerecon.functions.locations import strip_trailing_slashes
from lakerecon.functions.times import shift_timestamp
from lakerecon.model import (
    ADD,
    DELTA,
    LISTING_ORDER,
    RUNNING,
    TABLE_KEY,
    UNCHANGED,
    UPDATE,
)
from lakerecon.operators.commits import filter_commit_notifications
from lakerecon.operators.registry import (
    to_add_changes,
    is_external,
    filter_pending_changes,
)
from lakerecon.operators.topics import is_eligible
from lakerecon.scaling.joins import skew_safe_join, matching
from lakerecon.scaling.keyed import keep_last, union_by_name
from lakerecon.scaling.ordered import agg_following, with_running_values

EXISTS = "exists"

FOLDER_KEY = ["folder"]
TABLE_TOPIC_KEY = ["cluster_id", "table_name"]


def extract_triggers(events: DataFrame) -> DataFrame:
    """Return the ``folder`` and timestamp ``at`` of each Delta first-commit notification."""
    first_commits = filter_commit_notifications(events, DELTA).filter("is_first")
    return first_commits.select(
        F.col("location").alias("folder"), F.col("event_time").alias("at")
    )


def filter_running_readings(readings: DataFrame) -> DataFrame:
    """Return ``cluster_id, table_name`` and timestamp ``at`` for each reading of a running topic."""
    return readings.filter(F.col("phase") == RUNNING).select(
        "cluster_id",
        F.col("topic_name").alias("table_name"),
        F.col("observed_at").alias("at"),
    )


def with_folder(tables: DataFrame) -> DataFrame:
    """Add a ``folder`` column containing ``location`` without trailing slashes."""
    return tables.withColumn("folder", strip_trailing_slashes("location"))


def get_earliest_triggers(triggers: DataFrame) -> DataFrame:
    """Return the earliest trigger for each folder."""
    return triggers.groupBy("folder").agg(F.min("at").alias("at"))


def get_triggered_tables(tables: DataFrame, earliest_triggers: DataFrame) -> DataFrame:
    """Inner join tables to ``earliest_triggers`` on ``folder``, adding ``triggered_at``."""
    return skew_safe_join(
        tables, earliest_triggers.withColumnRenamed("at", "triggered_at"), FOLDER_KEY
    )


def get_table_observations(validated_entries: DataFrame) -> DataFrame:
    """Return the desired tables in each complete listing, with ``folder`` and ``listed_at``."""
    entries = validated_entries.filter(is_eligible()).withColumnsRenamed(
        {"topic_name": "table_name", "fetched_at": "listed_at"}
    )
    output_cols = [*TABLE_KEY, "snapshot_id", "location", "listed_at"]
    latest_entries = keep_last(
        entries.select(*output_cols, *LISTING_ORDER), output_cols[:3], LISTING_ORDER
    )
    return with_folder(latest_entries.select(*output_cols))


def get_first_listings_after_trigger(
    observations: DataFrame, earliest_triggers: DataFrame
) -> DataFrame:
    """Return each table's first listing, by snapshot ID, fetched at or after its folder's trigger."""
    listings = get_triggered_tables(observations, earliest_triggers).filter(
        "listed_at >= triggered_at"
    )
    first_listing = F.min(
        F.struct("snapshot_id", "triggered_at", "location", "listed_at")
    )
    return (
        listings.groupBy(*TABLE_KEY)
        .agg(first_listing.alias("lowest"))
        .select(*TABLE_KEY, "lowest.*")
    )


def find_superseding_listings(
    listings: DataFrame, registry: DataFrame, records: DataFrame
) -> DataFrame:
    """Find listings that are new or supersede their table's record, adding ``action`` and ``change``.

    ``action`` is the record's action and ``change`` is the change to apply now. A late-arriving
    listing with a lower snapshot ID may update the location of a table added by a trigger, unless
    something else has changed that location since.
    """
    order_cols = ["snapshot_id", "triggered_at"]
    registered_tables = registry.select(
        *TABLE_KEY, F.struct("table_comment").alias("stored")
    )
    previous_records = records.select(
        *TABLE_KEY, F.struct(*order_cols, "location", "action").alias("earlier")
    )
    is_new = F.col("earlier").isNull()
    action = F.coalesce(
        "earlier.action", F.when(F.col("stored").isNull(), ADD).otherwise(EXISTS)
    )
    is_unchanged_since_add = (action == ADD) & (
        F.col("stored.table_comment") == F.col("earlier.location")
    )
    change = (
        F.when(is_new, ADD)
        .when(
            is_unchanged_since_add & (F.col("location") != F.col("earlier.location")),
            UPDATE,
        )
        .otherwise(UNCHANGED)
    )
    return (
        listings.join(previous_records, TABLE_KEY, "left")
        .filter(
            is_new
            | (
                F.struct(*order_cols)
                < F.struct(*[f"earlier.{name}" for name in order_cols])
            )
        )
        .join(registered_tables, TABLE_KEY, "left")
        .select(*listings.columns, action.alias("action"), change.alias("change"))
    )


def listings_to_table_changes(listings: DataFrame) -> DataFrame:
    """Convert the output of ``find_superseding_listings`` to table changes."""
    return to_add_changes(listings).withColumns(
        {"action": F.col("change"), "table_format": F.lit(DELTA)}
    )


def build_registration_records(
    triggered_tables: DataFrame, registry: DataFrame, records: DataFrame
) -> DataFrame:
    """Return each triggered table's earliest known trigger and whether a trigger added the table."""
    registered_tables = registry.select(*TABLE_KEY, F.lit(True).alias("is_taken"))
    previous_records = records.select(
        *TABLE_KEY, F.struct("triggered_at", "action").alias("earlier")
    )
    is_added = F.col("is_taken").isNull() | (F.col("earlier.action") == ADD)
    return (
        triggered_tables.join(registered_tables, TABLE_KEY, "left")
        .join(previous_records, TABLE_KEY, "left")
        .select(
            *TABLE_KEY,
            "location",
            F.least("triggered_at", "earlier.triggered_at").alias("triggered_at"),
            F.when(is_added, ADD).otherwise(EXISTS).alias("action"),
        )
    )


def classify_change_sources(
    event_additions: DataFrame, sweep_changes: DataFrame, registry: DataFrame
) -> DataFrame:
    """Union event-driven additions and pending sweep changes, labeling each with ``handled_by``."""
    non_external_tables = registry.filter(~is_external()).select(
        *TABLE_KEY, F.lit("nobody").alias("handled_by")
    )
    event_rows = event_additions.withColumns(
        {
            "action": F.lit(ADD),
            "new_location": F.col("location"),
            "handled_by": F.lit("event"),
        }
    )
    sweep_rows = (
        filter_pending_changes(sweep_changes)
        .join(non_external_tables, TABLE_KEY, "left")
        .fillna({"handled_by": "sweep"})
    )
    return union_by_name(event_rows, sweep_rows).select(
        *TABLE_KEY, "action", "new_location", "handled_by", "triggered_at"
    )


def _time_bucket(timestamp: Column | str, window: timedelta) -> Column:
    return F.floor(F.unix_seconds(timestamp) / window.total_seconds())


def enrich_readings(
    readings: DataFrame, desired_tables: DataFrame, window: timedelta
) -> DataFrame:
    """Add the table key, ``folder`` and ``period`` to the output of ``filter_running_readings``.

    ``period`` identifies a time bucket of length ``window``.
    """
    tables = with_folder(desired_tables).select(*TABLE_KEY, "cluster_id", "folder")
    enriched_readings = skew_safe_join(
        readings.select(*TABLE_TOPIC_KEY, "at"), tables, TABLE_TOPIC_KEY
    )
    return enriched_readings.select(
        "folder", _time_bucket("at", window).alias("period"), "at", *TABLE_KEY
    )


def get_confirmation_periods(triggers: DataFrame, window: timedelta) -> DataFrame:
    """Return each ``folder`` and ``period`` in which a reading could confirm one of the triggers."""
    trigger_bucket = _time_bucket("at", window)
    return triggers.select(
        "folder", F.explode(F.array(trigger_bucket, trigger_bucket + 1)).alias("period")
    )


def drop_readings_after_confirmation(
    readings: DataFrame, confirmations: DataFrame
) -> DataFrame:
    """Drop readings taken at or after their table's confirmation.

    Any earlier trigger they could confirm is also confirmed by the existing confirmation.
    """
    joined = skew_safe_join(
        readings, confirmations.select(*TABLE_KEY, "confirmed_at"), TABLE_KEY, "left"
    )
    return joined.filter("confirmed_at IS NULL OR at < confirmed_at").drop(
        "confirmed_at"
    )


def find_confirmations(signals: DataFrame, window: timedelta) -> DataFrame:
    """Find each table's first trigger confirmed within ``window`` and its first confirming reading.

    Works like a forward as-of join per folder: each reading is shifted back by ``window`` and
    matched to the next trigger. This avoids pairing readings with every trigger, no matter how
    often the first commit was rewritten.
    """
    is_trigger = F.col("table_name").isNull()
    triggered_folders = signals.filter(is_trigger).select("folder").distinct()
    shifted_signals = matching(signals, triggered_folders, ["folder"]).withColumns(
        {
            "place": F.when(is_trigger, F.col("at")).otherwise(
                shift_timestamp("at", -window)
            ),
            "is_trigger": is_trigger,
        }
    )
    timeline = with_running_values(
        shifted_signals,
        ["folder"],
        ["place", "is_trigger", *TABLE_KEY],
        trigger_at=agg_following(F.min, F.when(is_trigger, F.col("at"))),
    )
    return (
        timeline.filter(~is_trigger & (F.col("trigger_at") <= F.col("at")))
        .groupBy(*TABLE_KEY)
        .agg(
            F.min("trigger_at").alias("committed_at"), F.min("at").alias("confirmed_at")
        )
    )


def merge_confirmations(
    new_confirmations: DataFrame, stored_confirmations: DataFrame
) -> DataFrame:
    """Merge each new confirmation with any stored one for its table, keeping the earlier timestamps."""
    timestamp_cols = ["committed_at", "confirmed_at"]
    previous_times = stored_confirmations.select(
        *TABLE_KEY, F.struct(*timestamp_cols).alias("earlier")
    )
    return new_confirmations.join(previous_times, TABLE_KEY, "left").select(
        *TABLE_KEY,
        *[F.least(name, f"earlier.{name}").alias(name) for name in timestamp_cols],
    )
