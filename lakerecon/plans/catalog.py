"""Catalog state for a sync: the table registry, tags and tag ownership."""

from collections.abc import Callable
from functools import cached_property, partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerecon.model import TABLE_KEY, TAG_KEY
from lakerecon.operators.manifests import owned_keys, parse_manifests
from lakerecon.operators.registry import get_registered_tables
from lakerecon.scaling.keyed import apply_edits
from lakerecon.sources.inputs import SCHEMAS, Inputs
from lakerecon.sources.outputs import RunOutput, run_concurrently
from lakerecon.sources.scratch import materialize
from lakerecon.sources.state import StoredTable, Tables, VersionedTables

REGISTRY = StoredTable("registry", tuple(TABLE_KEY), SCHEMAS["catalog_tables"])
TAGS = StoredTable("tags", tuple(TAG_KEY), SCHEMAS["catalog_tags"])
OWNERSHIP = StoredTable(
    "ownership", tuple(TAG_KEY), "schema_name string, table_name string, tag_key string"
)


class Catalog:
    """Catalog tables read from ``store``, falling back to the raw inputs if not yet stored.

    With ``fresh_export``, the input registry and tags take precedence over the stored ones and
    overwrite them on the next commit. Ownership is tracked only by sync runs, so it is preserved.
    """

    def __init__(
        self,
        inputs: Inputs,
        store: VersionedTables | None = None,
        *,
        fresh_export: bool = False,
    ):
        self.inputs = inputs
        self.store = store
        self._exported = (REGISTRY, TAGS) if fresh_export else ()

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        input_dir: str,
        state_dir: str | None = None,
        *,
        fresh_export: bool = False,
    ) -> Self:
        """Open a catalog from ``input_dir``. If given, ``state_dir`` must already exist."""
        store = VersionedTables(spark, state_dir) if state_dir else None
        if store and not store.folder.exists():
            raise FileNotFoundError(f"No run has stored any state in {state_dir}")
        return cls(Inputs(spark, input_dir), store, fresh_export=fresh_export)

    @classmethod
    def for_writing(
        cls, spark: SparkSession, input_dir: str, state_dir: str | None
    ) -> Self:
        """Open a catalog for writing. ``state_dir`` does not need to exist yet."""
        return cls(Inputs(spark, input_dir), VersionedTables(spark, state_dir))

    @property
    def registry(self) -> DataFrame:
        """All tables and views."""
        return self.read(REGISTRY)

    @property
    def tags(self) -> DataFrame:
        """All tags, whether owned by the sync or managed externally."""
        return self.read(TAGS)

    @property
    def ownership(self) -> DataFrame:
        """Tag keys recorded as owned by previous runs."""
        return self.read(OWNERSHIP)

    def registered(self, *scope_columns: str) -> DataFrame:
        """Return the registered tables for all scopes, regardless of mode."""
        return get_registered_tables(
            self.registry, self.inputs.scopes(), *scope_columns
        )

    @cached_property
    def landed_manifests(self) -> DataFrame:
        """Input manifest entries, parsed once and materialized."""
        return materialize(parse_manifests(self.inputs.read("tag_manifests")))

    def is_stored(self, table: StoredTable) -> bool:
        """Return whether ``table`` is read from the state store."""
        return (
            bool(self.store) and self.store.has(table) and table not in self._exported
        )

    def read(self, table: StoredTable, key_filter: Column | bool = True) -> DataFrame:
        """Read the registry, tags or ownership table, optionally filtered by ``key_filter``."""
        if self.is_stored(table):
            return self.store.read(table, key_filter)
        if table is OWNERSHIP:
            input_df = self._landed_ownership
        else:
            input_df = self.inputs.read(
                "catalog_tables" if table is REGISTRY else "catalog_tags"
            )
        return input_df.filter(F.lit(key_filter))

    def edited(self, table: StoredTable, edits: DataFrame) -> DataFrame:
        """Return ``table`` with ``edits`` applied, without committing them."""
        return apply_edits(self.read(table), edits, table.key)

    def commit(self, edits: Tables, *report_writers: Callable[[], object]) -> None:
        """Commit all edits atomically, but only if all ``report_writers`` succeed.

        An edited table that is not yet stored is initialized from the inputs, with edits applied.
        """
        unstored = [
            table for table in (REGISTRY, TAGS, OWNERSHIP) if not self.is_stored(table)
        ]
        overwrites = {table: self.read(table) for table in self._exported}
        overwrites |= {
            table: self.edited(table, edits[table])
            for table in unstored
            if table in edits
        }
        merges = {table: df for table, df in edits.items() if table not in unstored}
        write_state = partial(self.store.prepare, replace=overwrites, merge=merges)
        version, *_ = run_concurrently(self.inputs.spark, write_state, *report_writers)
        self.store.publish(version)
        self._exported = ()

    @cached_property
    def _landed_ownership(self) -> DataFrame:
        return materialize(owned_keys(self.landed_manifests, self.inputs.scopes()))


def start_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    state_dir: str | None,
    fresh_export: bool = False,
) -> tuple[Catalog, RunOutput]:
    """Create the catalog and output for a run. ``state_dir`` defaults to ``<output>/state``."""
    output = RunOutput(spark, output_dir)
    store = VersionedTables(spark, state_dir or f"{output.root}/state")
    return Catalog(Inputs(spark, input_dir), store, fresh_export=fresh_export), output
