"""Keyed Parquet tables with atomic multi-table commits.

Plain Parquet has neither ``MERGE`` nor transactions, but readers need a consistent view of the
registry, its tags and their ownership. A commit writes data to new directories, then publishes a
manifest listing every table's directories. A run that fails before publishing has no effect::

    <state_dir>/versions/0000000007.json
    <state_dir>/tables/<table>/<id>/part-*.parquet

Each table consists of a base snapshot and a few deltas (upserts and deletes), all sorted by key.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakerecon.scaling.joins import matching
from lakerecon.scaling.keyed import (
    DELETED_COLUMN,
    apply_edits,
    keep_last,
    union_by_name,
)
from lakerecon.sources.files import Folder
from lakerecon.sources.ordered_files import (
    ROWS_PER_PAGE,
    range_partition_and_sort,
    build_pushdown_filter,
    small_page_options,
)
from lakerecon.sources.outputs import resolve_output_folder, run_concurrently
from lakerecon.sources.scratch import materialize, write_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredTable:
    """The name, primary key and DDL schema of a table in ``VersionedTables``.

    Lookup columns come first in the key. Lookups read whole Parquet pages.
    """

    name: str
    key: tuple[str, ...]
    schema: str
    rows_per_page: int = ROWS_PER_PAGE

    @property
    def edit_schema(self) -> str:
        """The DDL schema for edits: the table's columns plus a delete flag."""
        return f"{self.schema}, {DELETED_COLUMN} boolean"


@dataclass(frozen=True)
class Part:
    """A base or delta directory of a table, and its size in bytes."""

    folder: str
    size: int


Tables = Mapping[StoredTable, DataFrame]
Version = dict[str, list[Part]]


class VersionedTables:
    """A snapshot of a state directory as of the last open, refresh or commit.

    Concurrent readers are supported, but only one job should write to a directory at a time.
    """

    def __init__(self, spark: SparkSession, state_dir: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, resolve_output_folder(spark, state_dir))
        latest_manifest = self.folder.last_match("versions/*.json")
        self.version_no = (
            int(latest_manifest.removesuffix(".json")) if latest_manifest else 0
        )
        self._version = self._read_version() if latest_manifest else {}

    def refresh(self) -> None:
        """Advance to the latest published version without listing older manifests."""
        while self.folder.exists(_version_file_path(self.version_no + 1)):
            self.version_no += 1
            self._version = self._read_version()

    def has(self, table: StoredTable) -> bool:
        """Return whether the table has ever been committed."""
        return table.name in self._version

    def read(self, table: StoredTable, key_filter: Column | bool = True) -> DataFrame:
        """Return one row per key, or an empty DataFrame if the table was never committed.

        ``key_filter`` is a predicate on key columns, pushed down to the base and each delta.
        """
        if not self.has(table):
            # The always-false filter lets the optimizer eliminate joins with this table.
            return self.spark.createDataFrame([], table.schema).filter(F.lit(False))
        base_part, *delta_parts = self._version[table.name]
        base_df = self._read_part(base_part, table.schema).filter(F.lit(key_filter))
        deltas = [
            self._read_part(part, table.edit_schema).filter(F.lit(key_filter))
            for part in delta_parts
        ]
        return (
            apply_edits(base_df, _get_latest_edits(deltas, table), table.key)
            if delta_parts
            else base_df
        )

    def matching(
        self, table: StoredTable, batch_df: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        """Look up rows matching the batch on the key prefix ``on``, using predicate pushdown."""
        if not self.has(table):
            return self.read(table)
        return matching(
            self.read(table, build_pushdown_filter(batch_df, on)),
            batch_df.select(*on).distinct(),
            on,
        )

    def commit(
        self, *, replace: Tables | None = None, merge: Tables | None = None
    ) -> None:
        """``prepare`` the next version and ``publish`` it."""
        self.publish(self.prepare(replace=replace or {}, merge=merge or {}))

    def prepare(self, *, replace: Tables, merge: Tables) -> Version:
        """Write the next version's data, which is not visible to readers until published.

        ``replace`` overwrites whole tables. ``merge`` must contain at most one edit per key, built
        with ``to_upserts`` or ``to_deletes``. Other tables are unchanged.
        """
        writes = {
            table.name: partial(write, table, df)
            for write, tables in (
                (self._write_whole, replace),
                (self._write_edits, merge),
            )
            for table, df in tables.items()
        }
        updated_parts = run_concurrently(self.spark, *writes.values())
        return self._version | dict(zip(writes, updated_parts, strict=True))

    def publish(self, version: Version) -> None:
        """Publish a prepared version. Raises ``FileExistsError`` if another job published first."""
        staging_path = f"drafts/{uuid4().hex}.json"
        self.folder.write_text(
            staging_path, json.dumps(version, default=asdict, indent=2)
        )
        self.folder.publish(staging_path, _version_file_path(self.version_no + 1))
        self.version_no, self._version = self.version_no + 1, version
        logger.info("Published version %d of %s", self.version_no, self.folder.uri)

    def _read_version(self) -> Version:
        manifest = json.loads(
            self.folder.read_text(_version_file_path(self.version_no))
        )
        return {
            name: [Part(**part) for part in parts] for name, parts in manifest.items()
        }

    def _write_whole(self, table: StoredTable, df: DataFrame) -> list[Part]:
        return [
            self._write_part(
                table,
                range_partition_and_sort(
                    _conform_to_schema(df, table.schema), table.key
                ),
            )
        ]

    def _write_edits(self, table: StoredTable, edits: DataFrame) -> list[Part]:
        """Write the edits as a new part, applying size-tiered compaction.

        Compaction starts at the first part no larger than all later parts combined, and merges it
        and all later parts into the new one. Part sizes therefore decrease geometrically, which
        keeps both the part count and write amplification low.
        """
        parts = self._version.get(table.name, [])
        edits = _conform_to_schema(edits, table.edit_schema)
        if not parts:
            return self._write_whole(table, edits.filter(f"NOT {DELETED_COLUMN}"))
        sizes = [part.size for part in parts]
        compaction_candidates = [
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        ]
        if not compaction_candidates:
            return [
                *parts,
                self._write_part(table, edits.sortWithinPartitions(*table.key)),
            ]
        compaction_start = compaction_candidates[0]
        if not compaction_start:
            return self._write_whole(
                table, apply_edits(self.read(table), materialize(edits), table.key)
            )
        deltas = [
            self._read_part(part, table.edit_schema)
            for part in parts[compaction_start:]
        ]
        compacted_df = range_partition_and_sort(
            _get_latest_edits([*deltas, edits], table), table.key
        )
        return [*parts[:compaction_start], self._write_part(table, compacted_df)]

    def _read_part(self, part: Part, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder.uri}/{part.folder}"
        )

    def _write_part(self, table: StoredTable, df: DataFrame) -> Part:
        part_dir = f"tables/{table.name}/{uuid4().hex}"
        write_table(
            df,
            f"{self.folder.uri}/{part_dir}",
            **small_page_options(table.rows_per_page),
        )
        return Part(part_dir, self.folder.size(part_dir))


def _version_file_path(version_no: int) -> str:
    return f"versions/{version_no:010}.json"


def _get_latest_edits(deltas: list[DataFrame], table: StoredTable) -> DataFrame:
    # Deltas must be ordered from oldest to newest.
    if len(deltas) == 1:
        return deltas[0]
    numbered_deltas = [
        delta.withColumn("part_no", F.lit(i)) for i, delta in enumerate(deltas)
    ]
    return keep_last(union_by_name(*numbered_deltas), table.key, ["part_no"]).drop(
        "part_no"
    )


def _conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match ``schema``. Raises if a column is missing."""
    target_schema = StructType.fromDDL(schema)
    return df.select(*target_schema.names).to(target_schema)
