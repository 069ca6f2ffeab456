"""Jobs that process topic listings, from raw pages to desired tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerecon.model import ENTRY_KEY
from lakerecon.operators import pages, topics
from lakerecon.plans.feeds import Feed, Services, load_all_listings
from lakerecon.sources.inputs import Inputs
from lakerecon.sources.outputs import RunOutput
from lakerecon.sources.scratch import materialize


def check_topic_listings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify topic listings as complete or failed, and quarantine the failed pages."""
    raw_pages = Inputs(spark, input_dir).read("topic_pages")
    feed = Feed(pages.decode_topic_pages(raw_pages).drop("entries"))
    RunOutput(spark, output_dir).write(
        "quarantined_topic_pages", pages.filter_failed_pages(feed.pages)
    )
    return pages.mark_latest_snapshots(feed.snapshots)


def scan_topics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one typed row per entry in each complete listing, with its position in the listing."""
    entries = load_all_listings(Inputs(spark, input_dir)).entries()
    topics_df = RunOutput(spark, output_dir).write("topics", entries)
    return topics_df.withColumn("table_formats", F.array_join("table_formats", ","))


def resolve_formats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve the table format in which each listed topic would be registered."""
    resolved = topics.resolve_formats(
        load_all_listings(Inputs(spark, input_dir)).entries()
    )
    return resolved.select(*ENTRY_KEY, "topic_name", "table_format", "supported")


def screen_topics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate topics for registration, and write eligible and rejected topics separately."""
    validated = topics.validate_topics(
        load_all_listings(Inputs(spark, input_dir)).entries()
    )
    eligible, rejected = RunOutput(spark, output_dir).write_all(
        eligible_topics=validated.filter(topics.is_eligible()),
        rejected_topics=validated.filter(~topics.is_eligible()),
    )
    return eligible.union(rejected).select(
        *ENTRY_KEY, "topic_name", "location", "reject_reason"
    )


def build_descriptors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive the desired tables for each schema from its cluster's current listing."""
    return Services(Inputs(spark, input_dir)).desired_tables


def route_formats(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one set of table descriptors per target catalog type, in its preferred format."""
    routed = materialize(
        topics.route_formats(Services(Inputs(spark, input_dir)).topics)
    )
    RunOutput(spark, output_dir).write_all(
        **{
            target: routed.filter(F.col("target") == target)
            for target in topics.TARGET_FORMATS
        }
    )
    return routed
