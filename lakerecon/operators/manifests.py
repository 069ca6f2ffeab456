"""Parse and build manifests, which store tag ownership in one of two formats.

A ``property`` holds one table's comma-separated keys. A ``file`` holds a whole schema's keys as a
JSON object mapping table names to key lists. Tags-only scopes use files; all others use properties.
Internally, ownership is represented as one row per table and key.

Files are written with one table per line, so that a schema can be written and read in parallel.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerecon.functions.documents import parse_document
from lakerecon.model import TABLE_KEY, TAG_KEY, TAGS_MODE
from lakerecon.scaling.joins import skew_safe_join, matching
from lakerecon.scaling.keyed import union_by_name

PROPERTY = "property"
FILE = "file"

MANIFEST_FILE_SCHEMA = "map<string, array<string>>"

# Substring of the message the catalog returns when a requested property does not exist.
MISSING_PROPERTY = "does not have property"


def manifest_kind_for_mode(sync_mode: Column) -> Column:
    """Return the manifest kind that a scope reads and writes in the given sync mode."""
    return F.when(sync_mode == TAGS_MODE, FILE).otherwise(PROPERTY)


def _is_kind(kind: str) -> Column:
    return F.col("manifest_kind") == kind


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """Parse manifests into one *entry* per table and manifest, with ``keys`` exactly as stored.

    A malformed file yields one entry with a null table name and the raw text in ``bad_text``.
    """
    text = F.col("manifest_text")
    properties = manifests.filter(
        _is_kind(PROPERTY)
        & F.col("table_name").isNotNull()
        & ~text.contains(MISSING_PROPERTY)
    ).select(*TABLE_KEY, "manifest_kind", F.split(text, ",").alias("keys"))
    content = F.col("content")
    files = (
        manifests.filter(_is_kind(FILE))
        .withColumn("content", parse_document(text, MANIFEST_FILE_SCHEMA))
        .filter(content.isNull() | (F.size(content) > 0))
        .withColumn("bad_text", F.when(content.isNull(), text))
        .select(
            *("schema_name", "manifest_kind", "bad_text"),
            F.explode_outer(content.cast(MANIFEST_FILE_SCHEMA)).alias(
                "table_name", "keys"
            ),
        )
    )
    return union_by_name(properties, files)


def find_unreadable_files(entries: DataFrame) -> DataFrame:
    """Return the malformed manifest files, which contribute no ownership claims."""
    return entries.filter(F.col("table_name").isNull()).select(
        "schema_name", "manifest_kind", F.col("bad_text").alias("manifest_text")
    )


def read_claims(entries: DataFrame) -> DataFrame:
    """Return one row per table, ``manifest_kind`` and claimed key."""
    claims = entries.select(
        *TABLE_KEY, "manifest_kind", F.explode("keys").alias("tag_key")
    )
    return claims.filter(F.col("tag_key") != "").distinct()


def _with_kind_in_use(manifests: DataFrame, scopes: DataFrame) -> DataFrame:
    tags_only = scopes.filter(F.col("sync_mode") == TAGS_MODE).select(
        "schema_name", "sync_mode"
    )
    joined = skew_safe_join(manifests, tags_only.distinct(), ["schema_name"], "left")
    in_use = F.col("manifest_kind") == manifest_kind_for_mode(F.col("sync_mode"))
    return joined.select(*manifests.columns, in_use.alias("in_use"))


def import_manifest(entries: DataFrame, scopes: DataFrame) -> DataFrame:
    """Return all claims, with ``in_use`` set where the kind matches the schema's sync mode."""
    return _with_kind_in_use(read_claims(entries), scopes)


def owned_keys(entries: DataFrame, scopes: DataFrame) -> DataFrame:
    """Build the ownership table from the claims in use."""
    return read_claims(_with_kind_in_use(entries, scopes).filter("in_use")).select(
        *TAG_KEY
    )


def with_owned_keys(tables: DataFrame, ownership: DataFrame) -> DataFrame:
    """Add ``keys``, a non-null array of each table's owned keys in ascending order."""
    key_lists = ownership.groupBy(*TABLE_KEY).agg(
        F.sort_array(F.collect_list("tag_key")).alias("keys")
    )
    return tables.join(key_lists, TABLE_KEY, "left").withColumn(
        "keys", F.coalesce("keys", F.array())
    )


def changed_key_lists(next_ownership: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the ``manifest_kind`` and new ``keys`` of each table whose owned keys change.

    ``next_ownership`` has ``owned`` and ``owned_after`` per key; ``tables`` has ``sync_mode``.
    """
    owned_after = F.col("owned_after")
    key_lists = next_ownership.groupBy(*TABLE_KEY).agg(
        F.sort_array(F.collect_list(F.when(owned_after, F.col("tag_key")))).alias(
            "keys"
        ),
        F.bool_or(F.col("owned") != owned_after).alias("has_changed"),
    )
    kind = manifest_kind_for_mode(F.col("sync_mode")).alias("manifest_kind")
    return (
        key_lists.filter("has_changed")
        .join(tables, TABLE_KEY)
        .select(*TABLE_KEY, kind, "keys")
    )


def export_manifest(changes: DataFrame) -> DataFrame:
    """Serialize each ``changed_key_lists`` row as the text of its manifest entry."""
    text = F.when(_is_kind(FILE), F.to_json("keys")).otherwise(
        F.array_join("keys", ",")
    )
    return changes.select(*TABLE_KEY, "manifest_kind", text.alias("manifest_text"))


def filter_property_changes(changes: DataFrame) -> DataFrame:
    """Return the ``changed_key_lists`` rows for tables that use a property manifest."""
    return changes.filter(_is_kind(PROPERTY))


def build_changed_files(
    changes: DataFrame, old_ownership: DataFrame, old_entries: DataFrame
) -> DataFrame:
    """Rebuild each manifest file affected by ``changed_key_lists``, with one ``line`` per table.

    Sorted by table name, a schema's lines form one JSON object. Unchanged entries are preserved,
    including empty ones.
    """
    changes = changes.filter(_is_kind(FILE)).select(*TABLE_KEY, "keys")
    old_tables = old_entries.filter(_is_kind(FILE)).select(*TABLE_KEY).dropna()
    schemas = changes.select("schema_name").distinct()
    combined = union_by_name(
        changes,
        matching(union_by_name(old_ownership, old_tables), schemas, ["schema_name"]),
    )
    keys = F.coalesce(F.max("keys"), F.sort_array(F.collect_list("tag_key")))
    entries = combined.groupBy(*TABLE_KEY).agg(keys.alias("keys"))

    name = F.col("table_name")
    bounds = combined.groupBy("schema_name").agg(
        F.min(name).alias("first"), F.max(name).alias("last")
    )
    line = F.concat(
        F.when(name == F.col("first"), "{").otherwise(" "),
        F.btrim(F.to_json(F.create_map(name, "keys")), F.lit("{}")),
        F.when(name == F.col("last"), "}").otherwise(","),
    )
    return skew_safe_join(entries, bounds, ["schema_name"]).select(
        *TABLE_KEY, line.alias("line")
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read manifest files as ``tag_manifests`` rows, one per line, preserving all keys."""
    lines = spark.read.schema("line string, schema_name string").text(str(folder))
    return lines.select(
        "schema_name",
        F.lit(None).cast("string").alias("table_name"),
        F.lit(FILE).alias("manifest_kind"),
        F.concat(F.lit("{"), F.btrim("line", F.lit("{ ,}")), F.lit("}")).alias(
            "manifest_text"
        ),
    )


def find_manifest_conflicts(claims: DataFrame, tags: DataFrame) -> DataFrame:
    """Return each claimed key, with ``claimed_by``, for tables managed by both manifest kinds."""
    in_both = F.bool_or(_is_kind(FILE)) & F.bool_or(_is_kind(PROPERTY))
    conflicts = (
        claims.groupBy(*TABLE_KEY).agg(in_both.alias("contested")).filter("contested")
    )
    claimed_by = (
        F.when(in_both, "both")
        .when(F.bool_or(_is_kind(FILE)), FILE)
        .otherwise(PROPERTY)
    )
    keys = (
        matching(claims, conflicts, TABLE_KEY)
        .groupBy(*TAG_KEY)
        .agg(claimed_by.alias("claimed_by"))
    )
    return _mark_present(keys, tags)


def validate_claims(
    claims: DataFrame, registry: DataFrame, tags: DataFrame
) -> DataFrame:
    """Flag keys claimed by either kind: ``table_exists``, and ``is_kept`` if the tag exists too."""
    existing = registry.select(*TABLE_KEY, F.lit(True).alias("table_exists"))
    joined = skew_safe_join(
        claims.select(*TAG_KEY), existing, TABLE_KEY, "left"
    ).fillna({"table_exists": False})
    return _mark_present(joined.distinct(), tags).select(
        *TAG_KEY,
        "table_exists",
        (F.col("table_exists") & F.col("present")).alias("is_kept"),
    )


def build_migration_report(validated_claims: DataFrame) -> DataFrame:
    """Summarize ``validate_claims`` output per table: kept and pruned counts, and the kept keys."""
    kept_keys = F.sort_array(F.collect_list(F.when(F.col("is_kept"), F.col("tag_key"))))
    return validated_claims.groupBy(*TABLE_KEY, "table_exists").agg(
        F.count_if("is_kept").alias("kept"),
        F.count_if(~F.col("is_kept")).alias("pruned"),
        F.array_join(kept_keys, ",").alias("kept_keys"),
    )


def _mark_present(keys: DataFrame, tags: DataFrame) -> DataFrame:
    existing_tags = tags.select(*TAG_KEY, F.lit(True).alias("present"))
    return keys.join(existing_tags, TAG_KEY, "left").fillna({"present": False})
