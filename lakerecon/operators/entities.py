"""Derive each table's desired tags from tag entities.

An entity describes one topic. Its *labels* become tags with the value ``true``, and its
*attributes* become tags with their value as a string. Each entity is a single row, so its items
are merged within that row and no shuffle is needed until topics are compared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerecon.functions.names import extract_cluster_topic
from lakerecon.functions.tag_text import clean_key, drop_reason, is_valid_key
from lakerecon.model import ENTRY_KEY, LISTING_ORDER
from lakerecon.scaling.joins import skew_safe_join
from lakerecon.scaling.keyed import keep_last
from lakerecon.sources.scratch import materialize

LABEL = "label"
ATTRIBUTE = "attribute"
LABEL_VALUE = "true"


def filter_cluster_entities(entities: DataFrame) -> DataFrame:
    """Keep entities that belong to the requested cluster and add their ``table_name``."""
    topic = extract_cluster_topic(F.col("qualified_name"), F.col("cluster_id"))
    named_entities = entities.withColumn("table_name", topic).drop("qualified_name")
    return named_entities.filter(F.col("table_name").isNotNull())


def _raw_items(origins: Sequence[str] = (LABEL, ATTRIBUTE)) -> Column:
    """Combine an entity's labels and attributes into one array, dropping items with no key or value."""

    def build_item(origin: str, index: Column, key: Column, value: Column) -> Column:
        return F.struct(
            F.lit(origin).alias("origin"),
            index.alias("item_no"),
            key.alias("raw_key"),
            value.alias("tag_value"),
        )

    items_by_origin = {
        LABEL: F.transform(
            "labels", lambda label, i: build_item(LABEL, i, label, F.lit(LABEL_VALUE))
        ),
        ATTRIBUTE: F.transform(
            "attributes",
            lambda attr, i: build_item(ATTRIBUTE, i, attr["name"], attr["value"]),
        ),
    }
    items = F.concat(
        *[F.coalesce(items_by_origin[origin], F.array()) for origin in origins]
    )
    return F.filter(items, lambda tag: (tag.raw_key != "") & tag.tag_value.isNotNull())


def _ranked_items() -> Column:
    """Return an entity's items with valid keys, sorted by normalized key, then ascending precedence.

    Attributes take precedence over labels. Within each origin, later items take precedence.
    """
    normalized_items = F.transform(
        _raw_items(),
        lambda item: F.struct(
            clean_key(item.raw_key).alias("tag_key"),
            (item.origin == ATTRIBUTE).alias("is_attribute"),
            item.item_no.alias("item_no"),
            item.tag_value.alias("tag_value"),
        ),
    )
    return F.sort_array(
        F.filter(normalized_items, lambda item: is_valid_key(item.tag_key))
    )


def _with_deduplicated_items(entities: DataFrame) -> DataFrame:
    """Replace labels and attributes with ``items``, the top-ranked item per key, sorted by key."""
    deduplicated_items = F.filter(
        "items", lambda item, i: ~item.tag_key.eqNullSafe(F.get("items", i + 1).tag_key)
    )
    ranked = entities.withColumn("items", _ranked_items()).drop("labels", "attributes")
    return ranked.withColumn("items", deduplicated_items)


def flatten_tags(
    entities: DataFrame, origins: Sequence[str] = (LABEL, ATTRIBUTE)
) -> DataFrame:
    """Explode labels and attributes into ``origin, item_no, raw_key, tag_value`` rows.

    Keys are not normalized.
    """
    return entities.select("*", F.inline(_raw_items(origins))).drop(
        "labels", "attributes"
    )


def normalize_tag_keys(raw_tags: DataFrame) -> DataFrame:
    """Return one row per raw key, with its ``uses`` and either a ``drop_reason`` or a ``tag_key``.

    ``spellings`` counts the raw keys that normalize to the same key.
    """
    normalized_key = clean_key("raw_key")
    keys = materialize(
        raw_tags.groupBy("raw_key").agg(
            F.when(is_valid_key(normalized_key), normalized_key).alias("tag_key"),
            drop_reason(normalized_key).alias("drop_reason"),
            F.count("*").alias("uses"),
        )
    )
    variant_counts = keys.groupBy("tag_key").agg(F.count("*").alias("spellings"))
    return skew_safe_join(keys, variant_counts, ["tag_key"], "left").select(
        *keys.columns, "spellings"
    )


def dropped_keys(entities: DataFrame) -> DataFrame:
    """Return labels and attributes whose key the catalog would reject, with the ``drop_reason``."""
    normalized_key = clean_key("raw_key")
    invalid_tags = flatten_tags(entities).filter(~is_valid_key(normalized_key))
    return invalid_tags.withColumn("drop_reason", drop_reason(normalized_key)).drop(
        "tag_value"
    )


def merge_tags(entities: DataFrame) -> DataFrame:
    """Return the top-ranked ``tag_value`` and its ``origin`` for each entity and normalized key."""
    origin = F.when(F.col("is_attribute"), ATTRIBUTE).otherwise(LABEL)
    # A plain inline would make Spark evaluate the array again to check that it is not empty.
    items = _with_deduplicated_items(entities).select(
        *ENTRY_KEY, "table_name", F.inline_outer("items")
    )
    return items.dropna(subset="tag_key").select(
        *ENTRY_KEY, "tag_key", "table_name", "tag_value", origin.alias("origin")
    )


def find_tag_collisions(entities: DataFrame) -> DataFrame:
    """Find keys where an attribute overwrote another value.

    Duplicate labels share the same value, so they alone do not count as a collision.
    """
    # The collected list is bounded by the number of items in a single entity.
    item = F.struct("is_attribute", "item_no", "tag_value")
    items_by_precedence = F.sort_array(F.collect_list(item), asc=False)
    return (
        entities.select(*ENTRY_KEY, "table_name", F.inline(_ranked_items()))
        .groupBy(*ENTRY_KEY, "tag_key", "table_name")
        .agg(
            F.count_if(~F.col("is_attribute")).alias("label_count"),
            F.count_if("is_attribute").alias("attribute_count"),
            F.get(items_by_precedence, 0).tag_value.alias("kept_value"),
            F.get(items_by_precedence, 1).tag_value.alias("lost_value"),
        )
        .filter((F.col("attribute_count") > 0) & F.col("lost_value").isNotNull())
    )


def get_topic_tags(entities: DataFrame, topic_key: Sequence[str]) -> DataFrame:
    """Return each topic's ``tags`` as an array of ``(tag_key, tag_value)``, sorted by key.

    Tags come from the topic's last entity with a valid tag and are never merged across entities.
    """
    entity_tags = _with_deduplicated_items(entities).select(
        *topic_key,
        *LISTING_ORDER,
        (F.array_size("items") > 0).alias("has_tags"),
        F.transform(
            "items", lambda item: item.dropFields("is_attribute", "item_no")
        ).alias("tags"),
    )
    return keep_last(entity_tags, topic_key, ["has_tags", *LISTING_ORDER]).select(
        *topic_key, "tags"
    )
