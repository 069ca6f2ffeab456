"""Discover and describe Iceberg tables using only bucket listings and metadata documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerecon.functions.documents import parse_document
from lakerecon.functions.locations import commit_folder
from lakerecon.functions.names import is_safe_name
from lakerecon.functions.tag_text import join_items
from lakerecon.model import ICEBERG, OBJECT_KEY, TABLE_KEY
from lakerecon.operators.commits import filter_commit_files
from lakerecon.scaling.joins import matching
from lakerecon.scaling.keyed import keep_last
from lakerecon.scaling.ordered import previous_row, with_running_values
from lakerecon.sources.scratch import materialize

DEFAULT_PREFIX = "warehouse/"

# Schema name for tables whose folder is directly under the prefix.
DEFAULT_SCHEMA = "default"

METADATA_DOCUMENT_SCHEMA = """struct<
    `current-schema-id`: bigint,
    schemas: array<struct<
        `schema-id`: bigint,
        fields: array<struct<id: bigint, name: string, type: variant, required: boolean>>>>>"""


def discover_tables(objects: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Return one row per table folder under ``prefix``, with its latest metadata file.

    The first two path segments after the prefix are the schema name and the table name.
    """
    prefix = f"{prefix.rstrip('/')}/" if prefix else ""
    key = F.col("object_key")
    files = (
        filter_commit_files(
            objects.select(*OBJECT_KEY).filter(key.startswith(prefix)), ICEBERG
        )
        .withColumn("path", F.substr(commit_folder(key), F.lit(len(prefix) + 1)))
        .filter(F.col("path") != "")
        .select(*OBJECT_KEY, "path", "version")
        .distinct()
    )
    file_count = F.count("*").alias("files")
    latest = keep_last(
        files, ["bucket_uri", "path"], ["version", "object_key"], file_count
    )
    first, second = (F.get(F.split("path", "/"), index) for index in (0, 1))
    return latest.select(
        "bucket_uri",
        F.concat("bucket_uri", F.lit(f"/{prefix}"), "path").alias("location"),
        F.when(second.isNull(), DEFAULT_SCHEMA).otherwise(first).alias("schema_name"),
        F.coalesce(second, first).alias("table_name"),
        "version",
        key.alias("metadata_key"),
        "files",
    )


def with_current_fields(documents: DataFrame) -> DataFrame:
    """Replace ``body`` with its current ``fields``, an array of ``(id, name, type, nullable)``.

    The array is null if the document is malformed, has no current schema or has an incomplete
    field.
    """

    def normalize_field(field: Column) -> Column:
        variant_type = F.schema_of_variant(field["type"])
        is_valid_type = (variant_type == "STRING") | variant_type.startswith("OBJECT")
        # Nested types are serialized as JSON with sorted object keys.
        type_text = F.when(is_valid_type, field["type"].cast("string"))
        return F.struct(
            field["id"].alias("id"),
            field["name"].cast("string").alias("name"),
            type_text.alias("type"),
            (~field["required"].eqNullSafe(True)).alias("nullable"),
        )

    def null_if_incomplete(fields: Column) -> Column:
        return F.when(
            F.forall(
                fields,
                lambda field: field["name"].isNotNull() & field["type"].isNotNull(),
            ),
            fields,
        )

    def extract_current_fields(document: Column) -> Column:
        current_id = F.zeroifnull(document["current-schema-id"])
        current = F.filter(
            document.schemas, lambda schema: schema["schema-id"] == current_id
        )
        columns = F.transform(
            F.slice(current, 1, 1), lambda s: F.transform(s.fields, normalize_field)
        )
        return F.get(F.transform(columns, null_if_incomplete), 0)

    fields = parse_document("body", METADATA_DOCUMENT_SCHEMA, extract_current_fields)
    return documents.withColumn("fields", fields).drop("body")


def read_documents(requested: DataFrame, metadata_files: DataFrame) -> DataFrame:
    """Add ``fields`` and ``skip_reason`` to rows that each reference a distinct metadata file.

    Only the requested documents are parsed. ``skip_reason`` is null for readable documents.
    """
    bodies = matching(metadata_files, requested, OBJECT_KEY).dropDuplicates(OBJECT_KEY)
    documents = with_current_fields(bodies).withColumn("found", F.lit(True))
    # Prevent a broadcast join: documents are much larger than their file sizes suggest.
    joined = requested.join(documents.hint("merge"), OBJECT_KEY, "left")
    return joined.withColumn("skip_reason", skip_reason("fields")).drop("found")


def skip_reason(content_col: str) -> Column:
    """Return why a document is skipped, based on whether ``found`` or ``content_col`` is null."""
    missing = F.when(F.col("found").isNull(), "missing_document")
    return missing.when(F.col(content_col).isNull(), "unreadable_document")


def describe_tables(discovered: DataFrame, metadata_files: DataFrame) -> DataFrame:
    """Read each table's latest metadata file, with no fallback to older versions."""
    requested = discovered.withColumnRenamed("metadata_key", "object_key")
    return read_documents(requested, metadata_files).withColumnRenamed(
        "object_key", "metadata_key"
    )


def table_columns(described: DataFrame) -> DataFrame:
    """Return one row per column of each readable table, numbered from 1."""
    return described.select("*", F.posexplode("fields").alias("index", "field")).select(
        "location",
        *TABLE_KEY,
        (F.col("index") + 1).alias("column_no"),
        F.col("field.name").alias("column_name"),
        F.col("field.type").alias("column_type"),
        "field.nullable",
    )


def validate_table_names(described: DataFrame) -> DataFrame:
    """Set ``skip_reason`` for tables whose names are unsafe to use in SQL statements."""
    reason = F.when(~is_safe_name("table_name"), "unsafe_name").otherwise(
        F.col("skip_reason")
    )
    return described.withColumn("skip_reason", reason)


def to_desired_tables(validated: DataFrame) -> DataFrame:
    """Return the tables to register, resolving name collisions by the greatest metadata key."""
    candidates = validated.filter(F.col("skip_reason").isNull()).select(
        *TABLE_KEY,
        "location",
        F.lit(ICEBERG).alias("table_format"),
        F.transform("fields", lambda field: field.dropFields("id")).alias(
            "table_columns"
        ),
        "version",
        "metadata_key",
    )
    return keep_last(candidates, TABLE_KEY, ["metadata_key", "location"])


def skipped_tables(validated: DataFrame, desired: DataFrame) -> DataFrame:
    """Return the discovered tables excluded from registration, each with its ``skip_reason``."""
    skipped = validated.join(desired, "location", "left_anti").drop("fields")
    return skipped.fillna({"skip_reason": "name_taken_by_another_folder"})


def format_column_list(fields: Column | str) -> Column:
    """Format a ``fields`` array as a string, such as ``id long not null, note string``."""
    return join_items(
        fields,
        lambda field: F.concat_ws(
            " ", field["name"], field["type"], F.when(~field["nullable"], "not null")
        ),
    )


def _find_schema_transitions(documents: DataFrame) -> DataFrame:
    """Return the old and new digests for each schema change between consecutive versions.

    The sort carries only a digest of each field list, and most commits leave it unchanged.
    """
    digests = documents.select("location", "version", "object_key", "digest")
    versions = materialize(
        keep_last(digests, ["location", "version"], ["object_key"]).drop("object_key")
    )
    transitions = with_running_values(
        versions, ["location"], ["version"], previous=previous_row("version", "digest")
    )
    digest_pair = F.array(
        F.struct(F.lit(True).alias("is_old"), "previous.digest"),
        F.struct(F.lit(False).alias("is_old"), "digest"),
    )
    return transitions.filter(F.col("digest") != F.col("previous.digest")).select(
        "location",
        "version",
        F.col("previous.version").alias("previous_version"),
        F.inline(digest_pair),
    )


def compute_schema_evolution(metadata_files: DataFrame) -> DataFrame:
    """Return the columns added, dropped or altered between consecutive readable table versions.

    Columns are matched by field ID, which is stable across renames. Documents are parsed before
    any shuffle, and field lists shared by multiple versions or copies are deduplicated.
    """
    # Hash the location too, so that a schema shared by many tables does not become a hot key.
    digest = F.unhex(F.md5(F.to_json(F.struct("location", "fields"))))
    documents = materialize(
        with_current_fields(
            filter_commit_files(metadata_files.dropna(subset=OBJECT_KEY), ICEBERG)
        )
        .filter(F.col("fields").isNotNull())
        .select("location", "version", "object_key", "fields", digest.alias("digest"))
    )
    schemas = documents.select("digest", "fields").dropDuplicates(["digest"])
    fields = (
        _find_schema_transitions(documents)
        .join(schemas.hint("merge"), "digest")
        # Repartition before exploding to avoid shuffling the transition key with every field.
        .repartition("location", "version")
        .select("*", F.posexplode("fields").alias("index", "field"))
        .filter(F.col("field.id").isNotNull())
    )
    group_key = [
        "location",
        "version",
        F.col("field.id").alias("field_id"),
        "previous_version",
    ]
    field_pairs = fields.groupBy(*group_key).agg(
        F.min_by("field", F.when(F.col("is_old"), F.col("index"))).alias("old"),
        F.min_by("field", F.when(~F.col("is_old"), F.col("index"))).alias("new"),
    )

    old, new = F.col("old"), F.col("new")
    change = (
        F.when(old.isNull(), "added").when(new.isNull(), "dropped").otherwise("altered")
    )
    return field_pairs.filter(~old.eqNullSafe(new)).select(
        "location",
        "version",
        "field_id",
        "previous_version",
        change.alias("change_type"),
        *[
            F.col(side)[attribute].alias(f"{side}_{attribute}")
            for attribute in ("name", "type", "nullable")
            for side in ("old", "new")
        ],
    )
