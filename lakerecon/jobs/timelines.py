"""Jobs that track tables, tags, services and topic phases over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerecon.functions.times import timestamp_literal
from lakerecon.operators import commits, history, pages, phases, rhythms
from lakerecon.operators.entities import filter_cluster_entities
from lakerecon.operators.topics import validate_topics
from lakerecon.plans.catalog import Catalog
from lakerecon.plans.feeds import Services, load_all_fetches, load_all_listings
from lakerecon.sources.inputs import Inputs
from lakerecon.sources.outputs import RunOutput


def table_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write validity intervals for each topic's table and location from all retained listings."""
    feed = load_all_listings(Inputs(spark, input_dir))
    intervals = history.build_table_history(
        validate_topics(feed.entries()), feed.snapshots
    )
    return RunOutput(spark, output_dir).write("table_history", intervals)


def tag_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an audit trail of each source tag's values and their validity intervals."""
    inputs = Inputs(spark, input_dir)
    feed = load_all_fetches(inputs, inputs.scopes())
    entries = feed.entries(
        inputs.scopes(), complete=history.sequence_snapshots(feed.snapshots)
    )
    intervals = history.build_tag_history(
        filter_cluster_entities(entries), feed.snapshots
    )
    return RunOutput(spark, output_dir).write("tag_history", intervals)


def fetch_outages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the intervals during which a service could not be read, per cluster."""
    inputs = Inputs(spark, input_dir)
    listings = pages.compute_snapshot_status(
        pages.decode_topic_pages(inputs.read("topic_pages"))
    )
    fetches = pages.compute_snapshot_status(
        pages.decode_tag_pages(inputs.read("tag_pages"))
    )
    return history.find_fetch_outages(pages.union_services(listings, fetches))


def table_lineage_groups(
    spark: SparkSession, input_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Group table names that refer to the same data through any chain of renames and moves."""
    catalog = Catalog.open(spark, input_dir, state_dir)
    scopes = catalog.inputs.scopes()
    listed_topics = validate_topics(
        load_all_listings(catalog.inputs, scopes).entries(scopes)
    )
    return history.build_lineage_groups(listed_topics, catalog.registered())


def detect_ready_topics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find every topic transition to the running phase in the poller's readings."""
    return phases.detect_ready_transitions(
        Inputs(spark, input_dir).read("phase_readings")
    )


def phase_spells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how long each topic spent in each phase, to identify stuck or flapping topics."""
    return phases.build_phase_intervals(Inputs(spark, input_dir).read("phase_readings"))


def commits_outside_running(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find commits made while the table's topic was not running, which suggests another writer."""
    inputs = Inputs(spark, input_dir)
    return phases.count_commits_while_not_running(
        load_all_listings(inputs).entries(),
        commits.filter_commit_notifications(inputs.read("storage_events")),
        inputs.read("phase_readings"),
    )


def detect_stalled_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: str | None = None,
    max_chance: float = rhythms.STALL_PROBABILITY_THRESHOLD,
    max_reading_hours: float = rhythms.MAX_READING_HOURS,
) -> DataFrame:
    """Estimate commit cadence and flag tables that stop committing while their topic is running.

    Returns every desired table with its ``status``, and writes the ``stalled`` ones. ``as_of`` is
    an ISO timestamp that defaults to the time of the poller's latest readings. The
    ``commit_reports`` input is optional.
    """
    inputs = Inputs(spark, input_dir)
    events = inputs.read("storage_events")
    readings = inputs.read("phase_readings")
    table_statuses = rhythms.stalled_tables(
        Services(inputs).desired_tables,
        events,
        inputs.read_if_landed("commit_reports"),
        readings,
        (
            timestamp_literal(as_of)
            if as_of
            else rhythms.estimate_as_of_time(readings, events)
        ),
        max_chance,
        max_reading_hours,
    )
    output = RunOutput(spark, output_dir)
    table_statuses = output.write("commit_rhythms", table_statuses)
    output.write("stalled_tables", table_statuses.filter(F.col("stalled")))
    return table_statuses
