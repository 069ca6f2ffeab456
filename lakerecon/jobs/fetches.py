"""Jobs that process tag fetches, from raw pages to merged tags per entity."""

from pyspark.sql import DataFrame, SparkSession

from lakerecon.functions.documents import list_length
from lakerecon.model import ENTRY_KEY, TABLE_KEY
from lakerecon.operators import entities, pages
from lakerecon.plans.feeds import Feed, load_all_fetches
from lakerecon.sources.inputs import Inputs
from lakerecon.sources.outputs import RunOutput

_RAW_TAG_COLUMNS = [*ENTRY_KEY, "item_no", "table_name", "raw_key", "tag_value"]


def _load_scoped_entities(spark: SparkSession, input_dir: str) -> DataFrame:
    inputs = Inputs(spark, input_dir)
    scopes = inputs.scopes()
    return entities.filter_cluster_entities(
        load_all_fetches(inputs, scopes).entries(scopes)
    )


def check_tag_fetches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify tag fetches as complete or failed, and quarantine the failed pages."""
    raw_pages = Inputs(spark, input_dir).read("tag_pages")
    feed = Feed(pages.decode_tag_pages(raw_pages).drop("entries"))
    RunOutput(spark, output_dir).write(
        "quarantined_tag_pages", pages.filter_failed_pages(feed.pages)
    )
    return pages.mark_latest_snapshots(feed.snapshots)


def scan_tag_entities(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one typed row per entity in each complete fetch, with its labels and attributes."""
    raw_pages = Inputs(spark, input_dir).read("tag_pages")
    feed = Feed(pages.decode_tag_pages(raw_pages, other_clusters=True))
    tag_entities = RunOutput(spark, output_dir).write("tag_entities", feed.entries())
    return tag_entities.select(
        *ENTRY_KEY,
        "qualified_name",
        list_length("labels").alias("label_count"),
        list_length("attributes").alias("attribute_count"),
    )


def scope_tag_entities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map tag entities to tables by their qualified names, dropping other clusters' topics."""
    return _load_scoped_entities(spark, input_dir).select(*ENTRY_KEY, *TABLE_KEY)


def flatten_classifications(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten classification labels into raw tag rows with the value ``true``."""
    scoped_entities = _load_scoped_entities(spark, input_dir)
    return entities.flatten_tags(scoped_entities, [entities.LABEL]).select(
        *_RAW_TAG_COLUMNS
    )


def flatten_business_metadata(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten business attributes of any JSON type into raw tag rows with string values."""
    scoped_entities = _load_scoped_entities(spark, input_dir)
    return entities.flatten_tags(scoped_entities, [entities.ATTRIBUTE]).select(
        *_RAW_TAG_COLUMNS
    )


def normalize_tag_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalize raw tag keys for the catalog, and flag dropped or colliding keys."""
    return entities.normalize_tag_keys(
        entities.flatten_tags(_load_scoped_entities(spark, input_dir))
    )


def merge_tags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge each entity's labels and attributes into one value per normalized key."""
    merged = entities.merge_tags(
        _load_scoped_entities(spark, input_dir).drop("schema_name")
    )
    return merged.select(*ENTRY_KEY, "tag_key", "table_name", "tag_value", "origin")


def tag_collisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report tag keys in the latest fetches where an attribute overwrote another value."""
    inputs = Inputs(spark, input_dir)
    latest_pages = pages.get_latest_pages(inputs.read("tag_pages"), inputs.scopes())
    latest_entities = Feed(pages.decode_tag_pages(latest_pages)).entries()
    return entities.find_tag_collisions(
        entities.filter_cluster_entities(latest_entities)
    )
