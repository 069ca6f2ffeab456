"""Commit cadence: estimate each table's typical commit gap and detect stalled tables."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerecon.functions.locations import strip_trailing_slashes
from lakerecon.functions.times import period_start, seconds_between, shift_timestamp
from lakerecon.model import RUNNING, TABLE_KEY, TOPIC_KEY
from lakerecon.operators.commits import filter_commit_notifications
from lakerecon.operators.phases import OBSERVED_ORDER
from lakerecon.scaling.joins import skew_safe_join, matching
from lakerecon.scaling.keyed import keep_last, union_by_name
from lakerecon.scaling.ordered import agg_preceding, with_running_values
from lakerecon.sources.scratch import materialize

STALLED = "stalled"

# Cadence is measured at this resolution, so no table is expected to commit more often.
CADENCE_PERIOD = timedelta(minutes=10)
# A table is overdue when the probability of a healthy table being idle that long falls below this.
STALL_PROBABILITY_THRESHOLD = 0.01
# Older readings are too stale to indicate a topic's current phase.
MAX_READING_HOURS = 72.0

_WEEK = timedelta(days=7)
# Idle time counts as weekly seasonality if the idle time a week ago was at least this fraction of it.
_WEEKLY_IDLE_FRACTION = 0.8
# Fallback commit gap, used when no table has enough history.
_PRIOR_COMMIT_GAP = timedelta(days=1)
_AS_OF_QUANTILE = 0.99


def estimate_as_of_time(readings: DataFrame, events: DataFrame) -> Column:
    """Estimate the time of the latest readings, falling back to the latest events' send time.

    The poller runs whether or not tables commit. A high quantile excludes far-future outliers.
    """
    for df, time_column in ((readings, "observed_at"), (events, "sent_at")):
        micros = df.agg(
            F.percentile_approx(F.unix_micros(time_column), _AS_OF_QUANTILE)
        ).first()[0]
        if micros is not None:
            return F.timestamp_micros(F.lit(micros))
    return F.current_timestamp()


def compute_commit_cadence(commits: DataFrame, as_of: Column) -> DataFrame:
    """Compute the cadence of each ``source`` from its commit timestamps (``at``) up to ``as_of``.

    Commits are bursty, so most gaps are tiny and their median does not reflect how long a healthy
    table may be idle. The typical gap is therefore the length-weighted mean: the expected length of
    the gap containing a random point in time. The longest gap is excluded so that one past outage
    does not mask the next. It is replaced by one pseudo-observation equal to the median source's
    typical gap, or up to the excluded gap if there is little other data, so that sources with short
    histories also get an estimate.
    """
    week_ago = shift_timestamp(as_of, -_WEEK)
    # Gaps within a period have negligible weight, so pre-aggregate busy tables to one row per period.
    periods = (
        commits.filter(F.col("at") <= as_of)
        .groupBy("source", period_start("at", CADENCE_PERIOD).alias("period"))
        .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    )
    lagged = with_running_values(
        periods, ["source"], ["period"], previous_at=agg_preceding(F.max, "last_at")
    )

    gap = F.round(seconds_between("previous_at", "first_at"))
    max_gap = F.zeroifnull(F.max(gap))
    weighted_mean = F.try_divide(
        F.sum(gap * gap) - max_gap * max_gap, F.sum(gap) - max_gap
    )
    source_stats = materialize(
        lagged.groupBy("source").agg(
            F.count("*").alias("active_periods"),
            F.max("last_at").alias("last_commit_at"),
            F.min(
                F.when(
                    F.col("last_at") <= week_ago, seconds_between("last_at", week_ago)
                )
            ).alias("silent_week_ago"),
            max_gap.alias("longest"),
            (seconds_between(F.min("first_at"), F.max("last_at")) - max_gap).alias(
                "watched"
            ),
            F.greatest(weighted_mean, F.lit(CADENCE_PERIOD.total_seconds())).alias(
                "pause"
            ),
        )
    )
    median_gap = (
        source_stats.filter("active_periods > 2")
        .agg(F.percentile_approx("pause", 0.5))
        .scalar()
    )
    gap_count = F.col("watched") / F.col("pause") + 1
    prior = F.coalesce(median_gap, F.lit(_PRIOR_COMMIT_GAP.total_seconds()))
    typical_gap = (
        F.col("watched") + F.greatest(prior, F.col("longest") / gap_count)
    ) / gap_count
    return source_stats.select(
        *("source", "active_periods", "last_commit_at", "silent_week_ago"),
        typical_gap.alias("usual_pause_seconds"),
        gap_count.alias("pauses"),
    )


def stalled_tables(
    desired: DataFrame,
    events: DataFrame,
    reports: DataFrame,
    readings: DataFrame,
    as_of: Column,
    probability_threshold: float = STALL_PROBABILITY_THRESHOLD,
    max_reading_hours: float = MAX_READING_HOURS,
) -> DataFrame:
    """Compute each desired table's ``status`` at ``as_of``, ignoring later commits and readings.

    Cadence comes from the topic service's ``reports`` when available, falling back to notifications
    for the table's location. ``silence_chance`` is the probability of being idle at least this long,
    assuming random gaps with a rate estimated only from the observed gaps (a Lomax tail).

    ================== ======================================================================
    ``no_commits``     no known commits
    ``on_time``        the idle time is plausible, or was comparable a week earlier
    ``phase_unknown``  overdue, and the topic has no reading
    ``phase_outdated`` overdue, and the latest reading is stale
    ``not_running``    overdue, and the topic is not running
    ``stalled``        overdue while running
    ================== ======================================================================
    """
    topic_source = F.array(*TOPIC_KEY)
    location_source = F.array("location")
    tables = materialize(
        desired.select(
            *TABLE_KEY,
            "cluster_id",
            F.col("table_name").alias("topic_name"),
            strip_trailing_slashes("location").alias("location"),
        )
    )
    sources = tables.select(
        *TABLE_KEY, F.posexplode(F.array(location_source, topic_source))
    ).toDF(*TABLE_KEY, "preference", "source")
    commits = union_by_name(
        filter_commit_notifications(events)
        .select(location_source, "event_time")
        .toDF("source", "at"),
        reports.select(topic_source, "committed_at").toDF("source", "at"),
    )
    relevant_commits = matching(
        commits, sources.select("source").distinct(), ["source"]
    )
    cadences = compute_commit_cadence(relevant_commits, as_of)
    latest_commit = F.max("last_commit_at").alias("newest_commit_at")
    table_cadences = keep_last(
        skew_safe_join(sources, cadences, ["source"]),
        TABLE_KEY,
        ["preference"],
        latest_commit,
    )
    phase_readings = readings.select(*TOPIC_KEY, *OBSERVED_ORDER, "phase").dropna()
    latest_readings = keep_last(
        phase_readings.filter(F.col("observed_at") <= as_of), TOPIC_KEY, OBSERVED_ORDER
    )

    idle_seconds = seconds_between("newest_commit_at", as_of)
    gap_count = F.col("pauses")
    tail_probability = F.pow(
        1 + idle_seconds / (F.col("usual_pause_seconds") * gap_count), -gap_count
    )
    is_weekly_idle = F.col("silent_week_ago") >= _WEEKLY_IDLE_FRACTION * idle_seconds
    status = (
        F.when(idle_seconds.isNull(), "no_commits")
        .when((tail_probability >= probability_threshold) | is_weekly_idle, "on_time")
        .when(F.col("phase").isNull(), "phase_unknown")
        .when(
            seconds_between("observed_at", as_of) > 3600 * max_reading_hours,
            "phase_outdated",
        )
        .when(F.col("phase") != RUNNING, "not_running")
        .otherwise(STALLED)
    )
    return (
        tables.join(table_cadences, TABLE_KEY, "left")
        .join(latest_readings, TOPIC_KEY, "left")
        .select(
            *(*TABLE_KEY, "cluster_id", "location", status.alias("status")),
            (status == STALLED).alias("stalled"),
            F.zeroifnull("active_periods").alias("active_periods"),
            "usual_pause_seconds",
            F.col("newest_commit_at").alias("last_commit_at"),
            idle_seconds.alias("silent_seconds"),
            tail_probability.alias("silence_chance"),
            F.col("phase").alias("last_phase"),
            F.col("observed_at").alias("last_phase_at"),
            as_of.alias("as_of"),
        )
    )
