"""Analyze polled readings of each topic's phase and correlate them with the topic's commits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerecon.functions.locations import strip_trailing_slashes
from lakerecon.functions.times import seconds_between
from lakerecon.model import RUNNING, TOPIC_KEY
from lakerecon.scaling.joins import skew_safe_join, matching
from lakerecon.scaling.keyed import union_by_name
from lakerecon.scaling.ordered import (
    agg_following,
    agg_preceding,
    next_row,
    previous_row,
    with_running_values,
)
from lakerecon.sources.scratch import materialize

OBSERVED_ORDER = ["observed_at", "reading_id"]
ARRIVAL_ORDER = ["sent_at", "reading_id"]
# A topic's current state is the received reading that sorts last by these columns.
STATE_ORDER = ["observed_at", *ARRIVAL_ORDER]


def _deduplicate_readings(readings: DataFrame, order_by: list[str]) -> DataFrame:
    valid_readings = readings.filter(F.col("topic_name").isNotNull())
    return valid_readings.select(*TOPIC_KEY, *order_by, "phase").distinct()


def _get_readings_with_phase(readings: DataFrame) -> DataFrame:
    return _deduplicate_readings(
        readings.filter(F.col("phase").isNotNull()), OBSERVED_ORDER
    )


def _is_transition_to_running() -> Column:
    return (F.col("phase") == RUNNING) & ~F.col("previous.phase").eqNullSafe(RUNNING)


def _transition_columns() -> list[Column | str]:
    return [
        "reading_id",
        *TOPIC_KEY,
        "observed_at",
        F.col("previous.phase").alias("previous_phase"),
    ]


def detect_ready_transitions(readings: DataFrame) -> DataFrame:
    """Detect transitions to running in event-time order, including late-arriving readings."""
    ordered = with_running_values(
        _deduplicate_readings(readings, OBSERVED_ORDER),
        TOPIC_KEY,
        OBSERVED_ORDER,
        previous=previous_row("phase", "observed_at"),
    )
    return ordered.filter(_is_transition_to_running()).select(
        *_transition_columns(), F.col("previous.observed_at").alias("previous_at")
    )


def detect_ready_transitions_on_arrival(
    readings: DataFrame, prior_state: DataFrame
) -> DataFrame:
    """Detect transitions to running in arrival order, ignoring stale readings as a subscriber does.

    ``prior_state`` holds each topic's latest reading from before this batch.
    """
    reading = F.struct(*STATE_ORDER, "phase")
    arrivals = union_by_name(
        prior_state.select(
            *TOPIC_KEY, *STATE_ORDER, "phase", F.lit(False).alias("is_new")
        ),
        _deduplicate_readings(readings, STATE_ORDER).withColumn("is_new", F.lit(True)),
    )
    ordered = with_running_values(
        arrivals,
        TOPIC_KEY,
        ["is_new", *ARRIVAL_ORDER],
        previous=agg_preceding(F.max, reading),
    )
    is_fresh = F.col("is_new") & (
        F.col("previous").isNull() | (reading > F.col("previous"))
    )
    return ordered.filter(is_fresh & _is_transition_to_running()).select(
        *_transition_columns()
    )


def build_phase_intervals(readings: DataFrame) -> DataFrame:
    """Collapse consecutive readings with the same phase into intervals, numbered per topic."""
    flagged = with_running_values(
        _get_readings_with_phase(readings),
        TOPIC_KEY,
        OBSERVED_ORDER,
        position=agg_preceding(F.sum, F.lit(1)),
        previous=previous_row("phase"),
        next=next_row("reading_id"),
    ).withColumn("starts_spell", ~F.col("phase").eqNullSafe(F.col("previous.phase")))
    # Keep only the first reading of each interval and the last reading of each topic.
    boundaries = materialize(
        flagged.filter(F.col("starts_spell") | F.col("next").isNull()).select(
            *TOPIC_KEY,
            "phase",
            "observed_at",
            "starts_spell",
            F.zeroifnull("position").alias("position"),
        )
    )
    intervals = with_running_values(
        boundaries,
        TOPIC_KEY,
        ["position"],
        earlier_spells=agg_preceding(F.sum, F.lit(1)),
        next=next_row("position", "observed_at", "starts_spell"),
    ).filter("starts_spell")

    is_closed = F.col("next.starts_spell")
    last_position = F.coalesce("next.position", "position") - F.when(
        is_closed, 1
    ).otherwise(0)
    end_time = F.coalesce("next.observed_at", "observed_at")
    return intervals.select(
        *TOPIC_KEY,
        (F.zeroifnull("earlier_spells") + 1).alias("spell_no"),
        "phase",
        F.col("observed_at").alias("started_at"),
        F.when(is_closed, end_time).alias("ended_at"),
        (last_position - F.col("position") + 1).alias("reading_count"),
        seconds_between("observed_at", end_time).alias("duration_seconds"),
    )


def count_commits_while_not_running(
    topics: DataFrame, commits: DataFrame, readings: DataFrame
) -> DataFrame:
    """Count commits to a topic's locations while it was not running, per topic and phase.

    A table's first commit is excluded because it is expected before the topic starts running.

    Pause boundaries are merged into a commit timeline, and the running count at each pause's start
    is subtracted from the count at its end. For each topic and location, the smaller side is
    replicated: pauses to the location's timeline, or commits to the topic's. This avoids row
    explosion when a topic has many locations or a location has many topics.
    """
    commit_events = commits.filter(~F.col("is_first")).select(
        "location", "event_id", "event_time"
    )
    commit_events = materialize(commit_events.distinct())
    pauses = materialize(
        build_phase_intervals(readings).filter(F.col("phase") != RUNNING)
    )
    locations = materialize(_get_paused_topic_locations(topics, commit_events, pauses))
    commit_heavy = locations.filter("commits > pauses")
    pause_heavy = locations.filter("commits <= pauses")

    def union_timelines(by_location: DataFrame, by_topic: DataFrame) -> DataFrame:
        return union_by_name(
            by_location.withColumn("line", F.array("location")),
            by_topic.withColumn("line", F.array(*TOPIC_KEY)),
        )

    pause_key = [*TOPIC_KEY, "phase", "spell_no", "line"]
    boundaries = F.create_map(F.lit(True), "started_at", F.lit(False), "ended_at")
    events = union_by_name(
        union_timelines(skew_safe_join(pauses, commit_heavy, TOPIC_KEY), pauses).select(
            *pause_key, F.explode(boundaries).alias("is_start", "at")
        ),
        union_timelines(
            matching(
                commit_events, commit_heavy.select("location").distinct(), ["location"]
            ),
            skew_safe_join(commit_events, pause_heavy, ["location"]),
        ).select("line", "event_id", "event_time", F.col("event_time").alias("at")),
    )
    # The null end of an open pause sorts last. On timestamp ties, boundaries sort before commits.
    timeline = with_running_values(
        events.withColumn("is_open", F.col("at").isNull()),
        ["line"],
        ["is_open", "at", "event_id", *TOPIC_KEY],
        commits_before=agg_preceding(F.sum, F.col("event_id").isNotNull().cast("int")),
        last_at=agg_preceding(F.max, "event_time"),
        first_at=agg_following(F.min, "event_time"),
    )

    is_start = F.col("is_start")
    running_count = F.zeroifnull("commits_before")
    return (
        timeline.filter(is_start.isNotNull())
        .groupBy(*pause_key)
        .agg(
            F.sum(F.when(is_start, -running_count).otherwise(running_count)).alias(
                "commit_count"
            ),
            F.min(F.when(is_start, F.col("first_at"))).alias("first_at"),
            F.max(F.when(~is_start, F.col("last_at"))).alias("last_at"),
        )
        .filter("commit_count > 0")
        .groupBy(*TOPIC_KEY, "phase")
        .agg(
            F.sum("commit_count").alias("commit_count"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )


def _get_paused_topic_locations(
    topics: DataFrame, commits: DataFrame, pauses: DataFrame
) -> DataFrame:
    """Return ``pauses`` and ``commits`` counts for each topic-location pair that has both."""
    locations = topics.select(
        *TOPIC_KEY, strip_trailing_slashes("location").alias("location")
    )
    commit_counts = commits.groupBy("location").agg(F.count("*").alias("commits"))
    pause_counts = pauses.groupBy(*TOPIC_KEY).agg(F.count("*").alias("pauses"))
    return skew_safe_join(
        skew_safe_join(locations.distinct(), commit_counts, ["location"]),
        pause_counts,
        TOPIC_KEY,
    )
