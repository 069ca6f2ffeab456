"""Jobs that audit table inventories: the table descriptors supplied by other sources."""

from pyspark.sql import DataFrame, SparkSession

from lakerecon.functions.documents import list_length
from lakerecon.model import INVENTORY_MODE, TABLE_KEY
from lakerecon.operators import inventory, registry
from lakerecon.plans.catalog import Catalog
from lakerecon.scaling.joins import matching
from lakerecon.sources.inputs import Inputs
from lakerecon.sources.outputs import RunOutput


def validate_descriptors(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate an inventory and write a finding for everything the catalog would reject."""
    findings = inventory.validate_descriptors(
        Inputs(spark, input_dir).read("source_tables")
    )
    return RunOutput(spark, output_dir).write("findings", findings)


def keep_last(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate an inventory, keeping the last listed descriptor for each table."""
    entries = Inputs(spark, input_dir).read("source_tables")
    entries = entries.withColumn("column_count", list_length("table_columns")).drop(
        "table_columns"
    )
    return inventory.get_latest_descriptors(entries).join(
        inventory.count_entries(entries), TABLE_KEY
    )


def compare_keys(
    spark: SparkSession, input_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Classify table names as inventory-only, catalog-only or present in both."""
    catalog = Catalog.open(spark, input_dir, state_dir)
    scopes = catalog.inputs.scopes([INVENTORY_MODE])
    source_keys = matching(
        catalog.inputs.read("source_tables").select(*TABLE_KEY), scopes, ["schema_name"]
    )
    return registry.compare_keys(
        source_keys, registry.get_registered_tables(catalog.registry, scopes)
    )


def detect_drift(
    spark: SparkSession, input_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Find registered tables whose location or column list differs from their descriptor."""
    catalog = Catalog.open(spark, input_dir, state_dir)
    desired_tables = inventory.as_desired_tables(catalog.inputs.read("source_tables"))
    return registry.detect_drift(desired_tables, catalog.registered())
