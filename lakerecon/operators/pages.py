"""Decode landed API response pages and check snapshots for completeness.

A snapshot is a service's full paginated response for one cluster. Anything missing from a snapshot
is removed from the catalog, so only snapshots known to be complete may be used.

Both services decode to the same columns, one row per distinct page:

- ``fault``: null, or the failure status that this page propagates to its snapshot.
- ``has_more``: whether another page is expected.
- ``entries``: the page's typed topics or tag entities.
- ``body``: retained only for failed pages, so that they can be quarantined.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerecon.functions.attribute_values import extract_attribute_text, mark_values
from lakerecon.functions.documents import ANY_VALUE, list_length, parse_document
from lakerecon.functions.names import extract_cluster_topic
from lakerecon.model import PAGE_KEY, SNAPSHOT_KEY
from lakerecon.scaling.joins import skew_safe_join, matching
from lakerecon.scaling.keyed import keep_last, union_by_name

Decoder = Callable[[DataFrame], DataFrame]

COMPLETE = "complete"
REQUEST_FAILED = "request_failed"
CORRUPT = "corrupt"
SERVICE_ERROR = "service_error"
GAP = "gap"
UNFINISHED = "unfinished"

# The tag service returns no next link. Every page except the last has this many entities.
TAG_PAGE_SIZE = 500

TOPIC_PAGE_SCHEMA = """struct<
    data: array<struct<
        spec: struct<
            display_name: string,
            table_formats: array<string>,
            storage: struct<table_path: string>>,
        status: struct<phase: string>>>,
    metadata: struct<next: string>>"""

TAG_PAGE_SCHEMA = f"""struct<
    data: struct<kafka_topic: array<struct<
        qualifiedName: string,
        tags: array<string>,
        business_metadata: array<struct<name: string, value: {ANY_VALUE}>>>>>,
    errors: array<struct<message: string>>>"""


def decode_topic_pages(pages: DataFrame) -> DataFrame:
    """Decode topic listing pages. Entries have ``topic_name, location, phase, table_formats``."""
    response = F.col("reply")
    entries = F.transform(
        response.data,
        lambda topic: F.struct(
            topic.spec.display_name.cast("string").alias("topic_name"),
            topic.spec.storage.table_path.cast("string").alias("location"),
            topic.status.phase.cast("string").alias("phase"),
            topic.spec.table_formats.cast("array<string>").alias("table_formats"),
        ),
    )
    has_next_link = response.metadata.next.cast("string") != ""
    parsed = pages.withColumn("reply", parse_document("body", TOPIC_PAGE_SCHEMA))
    return _build_decoded_pages(parsed, entries, has_more=has_next_link)


def decode_tag_pages(pages: DataFrame, *, other_clusters: bool = False) -> DataFrame:
    """Decode tag pages. Entries have ``qualified_name, labels, attributes``, with string values.

    A fetch lists the topics of every cluster in the environment. Unless ``other_clusters`` is set,
    entities from other clusters are replaced with nulls, which preserves array positions.
    """
    response = F.col("reply")

    def decode_attribute(item: Column) -> Column:
        name = item["name"].cast("string")
        return F.struct(
            name.alias("name"), extract_attribute_text(item.value).alias("value")
        )

    def decode_entity(entity: Column) -> Column:
        name = entity.qualifiedName.cast("string")
        content = F.struct(
            name.alias("qualified_name"),
            entity.tags.cast("array<string>").alias("labels"),
            F.transform(entity.business_metadata, decode_attribute).alias("attributes"),
        )
        is_same_cluster = extract_cluster_topic(name, F.col("cluster_id")).isNotNull()
        return content if other_clusters else F.when(is_same_cluster, content)

    marked = pages.withColumn("marked", mark_values("body"))
    return _build_decoded_pages(
        marked.withColumn("reply", parse_document("marked", TAG_PAGE_SCHEMA)),
        F.transform(response.data.kafka_topic, decode_entity),
        has_more=list_length(response.data.kafka_topic) >= TAG_PAGE_SIZE,
        has_errors=list_length(response.errors) > 0,
    )


def _build_decoded_pages(
    pages: DataFrame,
    entries: Column,
    has_more: Column,
    has_errors: Column | bool = False,
) -> DataFrame:
    """Build decoded pages, deduplicating last to avoid sorting or shuffling valid page bodies."""
    fault = (
        F.when(~F.col("ok"), REQUEST_FAILED)
        .when(F.col("reply").isNull(), CORRUPT)
        .when(F.lit(has_errors), SERVICE_ERROR)
    )
    return pages.select(
        *PAGE_KEY,
        "fetched_at",
        "http_status",
        fault.alias("fault"),
        F.coalesce(has_more, F.lit(False)).alias("has_more"),
        entries.alias("entries"),
        F.when(fault.isNotNull(), F.col("body")).alias("body"),
    ).dropDuplicates(PAGE_KEY)


def merge_buffered_pages(incoming: DataFrame, buffered: DataFrame) -> DataFrame:
    """Merge and deduplicate decoded pages, flagging the buffered ones with ``is_held``."""
    flagged = incoming.withColumn("is_held", F.lit(False)), buffered.withColumn(
        "is_held", F.lit(True)
    )
    return keep_last(union_by_name(*flagged), PAGE_KEY, ["is_held"])


def filter_failed_pages(decoded: DataFrame) -> DataFrame:
    """Return the pages that failed, are corrupt or contain errors, including their bodies."""
    return decoded.filter(F.col("fault").isNotNull()).drop("has_more", "entries")


def compute_snapshot_status(decoded: DataFrame) -> DataFrame:
    """Return one row per snapshot with its page count, earliest ``fetched_at`` and ``status``."""
    last_page = F.max("page_no")

    def has_fault(fault: str) -> Column:
        return F.bool_or(F.col("fault") == fault)

    status = (
        F.when(has_fault(REQUEST_FAILED), REQUEST_FAILED)
        .when(has_fault(CORRUPT), CORRUPT)
        .when(has_fault(SERVICE_ERROR), SERVICE_ERROR)
        .when((F.min("page_no") != 0) | (last_page != F.count("*") - 1), GAP)
        .when(F.max_by("has_more", "page_no"), UNFINISHED)
        .otherwise(COMPLETE)
    )
    return decoded.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("pages"),
        F.min("fetched_at").alias("fetched_at"),
        status.alias("status"),
    )


def is_complete() -> Column:
    """Return whether a row's ``status`` marks its snapshot as complete and safe to use."""
    return F.col("status") == COMPLETE


def get_latest_snapshots(df: DataFrame) -> DataFrame:
    """Return the highest ``snapshot_id`` per cluster from page or snapshot rows."""
    return df.groupBy("cluster_id").agg(F.max("snapshot_id").alias("snapshot_id"))


def mark_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add ``is_newest``. Only the latest snapshot can be current; there is no fallback."""
    latest = get_latest_snapshots(snapshots).withColumn("is_newest", F.lit(True))
    return snapshots.join(latest, SNAPSHOT_KEY, "left").fillna({"is_newest": False})


def get_latest_pages(pages: DataFrame, scopes: DataFrame) -> DataFrame:
    """Return the pages of each scope's latest snapshot, identified without reading page bodies.

    Bodies are shuffled once, by page key. This distributes parsing regardless of cluster size and
    co-locates duplicate pages.
    """
    latest = get_latest_snapshots(pages).join(scopes, "cluster_id", "left_semi")
    page_keys = matching(pages.select(*PAGE_KEY), latest, SNAPSHOT_KEY)
    return pages.join(page_keys.hint("shuffle_hash"), PAGE_KEY, "left_semi")


def filter_pages_by_keys(pages: DataFrame, keys: DataFrame) -> DataFrame:
    """Return pages that match the distinct ``keys`` or have a null snapshot ID or page number.

    Null keys never match, but a page without a number must still invalidate its snapshot. Bodies
    are shuffled once, by page key, so that decoding can deduplicate without another shuffle.
    """
    flagged_keys = keys.withColumn("is_wanted", F.lit(True))
    joined = pages.join(flagged_keys.hint("shuffle_hash"), PAGE_KEY, "left")
    return joined.filter("is_wanted OR snapshot_id IS NULL OR page_no IS NULL").drop(
        "is_wanted"
    )


def explode_entries(decoded: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return one row per entry of ``snapshots``, with their columns, ``page_no`` and ``pos``."""
    pages = skew_safe_join(
        decoded.select(*PAGE_KEY, "entries"), snapshots, SNAPSHOT_KEY
    )
    base_columns = [*snapshots.columns, "page_no"]
    return pages.select(
        *base_columns, F.posexplode("entries").alias("pos", "entry")
    ).select(*base_columns, "pos", "entry.*")


def union_services(topic_rows: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """Union pages or snapshots from both services, recording the source in ``service``."""
    return topic_rows.withColumn("service", F.lit("topics")).unionByName(
        tag_rows.withColumn("service", F.lit("tags"))
    )
