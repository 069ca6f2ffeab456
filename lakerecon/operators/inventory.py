"""Validate and deduplicate inventories: table descriptors, with columns, from any other source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerecon.functions.locations import has_lake_scheme
from lakerecon.functions.names import is_safe_name
from lakerecon.model import SUPPORTED_FORMATS, TABLE_KEY
from lakerecon.scaling.keyed import keep_last

# Column types allowed in a CREATE statement (case-insensitive).
COLUMN_TYPES = (
    "STRING INT BIGINT LONG FLOAT DOUBLE BOOLEAN DATE TIMESTAMP BINARY DECIMAL ARRAY MAP STRUCT"
).split()


def _validation_errors() -> Column:
    """Return an array of an entry's validation errors. Table-level errors use column number 0."""

    def check(
        problem: str, value: Column, is_valid: Column, column_no: Column | int = 0
    ) -> Column:
        error = F.struct(
            F.lit(problem).alias("problem"),
            F.lit(column_no).alias("column_no"),
            value.alias("bad_value"),
        )
        return F.when(~is_valid.eqNullSafe(True), error)

    def validate_column(column: Column, index: Column) -> Column:
        name, type_name = column["name"], column["type"]
        return F.array(
            check("column_name", name, is_safe_name(name), index + 1),
            check(
                "column_type",
                type_name,
                F.upper(type_name).isin(COLUMN_TYPES),
                index + 1,
            ),
        )

    table_checks = F.array(
        check("schema_name", F.col("schema_name"), is_safe_name("schema_name")),
        check("table_name", F.col("table_name"), is_safe_name("table_name")),
        check(
            "location", F.col("storage_location"), has_lake_scheme("storage_location")
        ),
        check(
            "format",
            F.col("table_format"),
            F.upper("table_format").isin(*SUPPORTED_FORMATS),
        ),
    )
    columns = F.coalesce("table_columns", F.array())
    return F.array_compact(
        F.concat(table_checks, F.flatten(F.transform(columns, validate_column)))
    )


def validate_descriptors(entries: DataFrame) -> DataFrame:
    """Return one row per entry and catalog rule violation: ``problem, column_no, bad_value``."""
    return entries.select("entry_id", F.inline(_validation_errors())).distinct()


def filter_valid_entries(entries: DataFrame) -> DataFrame:
    """Return the entries with no validation errors."""
    return entries.filter(F.array_size(_validation_errors()) == 0)


def filter_invalid_entries(entries: DataFrame) -> DataFrame:
    """Return the distinct invalid entries, with their validation errors added as ``findings``."""
    invalid = entries.filter(F.array_size(_validation_errors()) > 0).distinct()
    return invalid.withColumn("findings", _validation_errors())


def get_latest_descriptors(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each table. Nulls are not filled from earlier entries."""
    return keep_last(entries.dropna(subset=TABLE_KEY), TABLE_KEY, ["entry_id"])


def count_entries(entries: DataFrame) -> DataFrame:
    """Count the distinct entries for each table."""
    return entries.groupBy(*TABLE_KEY).agg(
        F.count_distinct("entry_id").alias("entries")
    )


def as_desired_tables(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each table, with the columns that table sync expects."""
    return get_latest_descriptors(entries).select(
        *TABLE_KEY,
        F.col("storage_location").alias("location"),
        F.upper("table_format").alias("table_format"),
        "table_columns",
    )
