"""Bucket notification metrics: delivery latency, high-traffic tables and lost notifications."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerecon.functions.times import seconds_between, shift_timestamp, utc_date
from lakerecon.model import OBJECT_KEY
from lakerecon.operators.commits import filter_commit_notifications, filter_commit_files
from lakerecon.scaling.joins import skew_safe_join
from lakerecon.scaling.keyed import union_by_name
from lakerecon.sources.scratch import materialize

DELAY_QUANTILES = {"p50_delay": 0.5, "p95_delay": 0.95, "p99_delay": 0.99}

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Minimum share of daily deliveries for a table to count as high-traffic.
MIN_TRAFFIC_SHARE = 0.002

# File modification times and notification event times come from different clocks.
CLOCK_SKEW_TOLERANCE = timedelta(seconds=5)


def approx_event_delay(events: DataFrame) -> DataFrame:
    """Compute approximate quantiles of notification delay in seconds, per scheme and UTC day."""
    delays = events.select(
        "event_id",
        F.substring_index("bucket_uri", "://", 1).alias("scheme"),
        utc_date("event_time").alias("event_date"),
        seconds_between("event_time", "sent_at").alias("delay"),
    ).distinct()
    quantiles = F.percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return delays.groupBy("scheme", "event_date").agg(
        F.count("*").alias("event_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)],
        F.max("delay").alias("max_delay"),
    )


def find_busiest_tables(
    events: DataFrame, min_share: float = MIN_TRAFFIC_SHARE
) -> DataFrame:
    """Find locations with at least ``min_share`` of a UTC day's commit notifications.

    Duplicate deliveries are included. Partial aggregation before the shuffle keeps exact counts
    cheap.
    """
    counts = materialize(
        filter_commit_notifications(events)
        .groupBy(utc_date("event_time").alias("event_date"), "location")
        .agg(F.count("*").alias("delivery_count"))
    )
    daily_totals = counts.groupBy("event_date").agg(
        F.sum("delivery_count").alias("day_total")
    )
    return skew_safe_join(counts, daily_totals, ["event_date"]).filter(
        F.col("delivery_count") / F.col("day_total") >= min_share
    )


def find_lost_notifications(
    objects: DataFrame, events: DataFrame, since: Column | None = None
) -> DataFrame:
    """Summarize, per location, the commit files with no notification for their latest write.

    Only files modified at or after ``since`` are checked. It defaults to the event time of the
    earliest retained commit notification.
    """
    if since is None:
        since = filter_commit_notifications(events).agg(F.min("event_time")).scalar()
    commit_files = filter_commit_files(objects.filter(F.col("modified_at") >= since))
    is_notified = F.max("event_time") >= shift_timestamp(
        F.max("modified_at"), -CLOCK_SKEW_TOLERANCE
    )
    is_lost = ~is_notified.eqNullSafe(True)
    file_status = (
        union_by_name(commit_files, filter_commit_notifications(events))
        .groupBy(*OBJECT_KEY, "location", "is_first")
        .agg(F.max("modified_at").alias("modified_at"), is_lost.alias("is_lost"))
        .filter(F.col("modified_at").isNotNull())
    )
    return (
        file_status.groupBy("location")
        .agg(
            F.count("*").alias("listed_commits"),
            F.count_if("is_lost").alias("lost_commits"),
            F.bool_or(F.col("is_lost") & F.col("is_first")).alias("first_commit_lost"),
            F.max(F.when(F.col("is_lost"), F.col("modified_at"))).alias("last_lost_at"),
        )
        .filter("lost_commits > 0")
    )
