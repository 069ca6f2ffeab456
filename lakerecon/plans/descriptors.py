"""Table sync from the two sources that provide table schemas: inventories and buckets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerecon.functions.names import is_safe_name
from lakerecon.model import INVENTORY_MODE, OBJECT_KEY, STORAGE_MODE
from lakerecon.operators import iceberg, inventory, registry
from lakerecon.operators.scopes import find_unread_source_scopes
from lakerecon.plans.catalog import REGISTRY, Catalog
from lakerecon.scaling.joins import matching
from lakerecon.sources.outputs import RunOutput
from lakerecon.sources.scratch import materialize


def plan_inventory_changes(catalog: Catalog) -> DataFrame:
    """Compute table changes for ``inventory`` scopes, using only valid descriptors."""
    scopes = catalog.inputs.scopes([INVENTORY_MODE]).filter(is_safe_name("schema_name"))
    entries = matching(catalog.inputs.read("source_tables"), scopes, ["schema_name"])
    desired = inventory.as_desired_tables(inventory.filter_valid_entries(entries))
    return _plan_table_changes(catalog, desired, scopes)


def _plan_table_changes(
    catalog: Catalog, desired: DataFrame, scopes: DataFrame
) -> DataFrame:
    changes = registry.diff_tables(
        desired, registry.get_registered_tables(catalog.registry, scopes)
    )
    return registry.suppress_removals(
        changes, find_unread_source_scopes(catalog.inputs.scopes(), scopes)
    )


class StoragePlan:
    """Sync plan for ``storage`` scopes: ``desired`` tables, ``skipped`` tables and ``changes``."""

    def __init__(self, catalog: Catalog, prefix: str):
        inputs = catalog.inputs
        is_valid_scope = is_safe_name("schema_name") & F.col("bucket_uri").isNotNull()
        scopes = inputs.scopes([STORAGE_MODE]).filter(is_valid_scope)

        buckets = scopes.select("bucket_uri").distinct()
        objects = matching(
            inputs.read("storage_objects").select(*OBJECT_KEY), buckets, ["bucket_uri"]
        )
        discovered = materialize(iceberg.discover_tables(objects, prefix))
        in_scope = matching(discovered, scopes, ["bucket_uri", "schema_name"])
        descriptors = iceberg.describe_tables(in_scope, inputs.read("metadata_files"))
        validated = materialize(iceberg.validate_table_names(descriptors))

        self.desired = iceberg.to_desired_tables(validated)
        self.skipped = iceberg.skipped_tables(validated, self.desired)
        self.changes = materialize(_plan_table_changes(catalog, self.desired, scopes))


def store_table_changes(
    catalog: Catalog, changes: DataFrame, output: RunOutput, **reports: DataFrame
) -> None:
    """Write ``changes`` and ``reports``, and commit the registry merge if all writes succeed."""
    catalog.commit(
        {REGISTRY: registry.build_registry_edits(catalog.registry, changes)},
        lambda: output.write_all(
            table_changes=registry.filter_pending_changes(changes), **reports
        ),
    )
