"""Readers and explicit schemas for the input tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerecon.sources.files import Folder

COLUMN_LIST_TYPE = "array<struct<name: string, type: string, nullable: boolean>>"

_PAGES_SCHEMA = """cluster_id string, snapshot_id bigint, page_no int, fetched_at timestamp,
    ok boolean, http_status int, body string"""

SCHEMAS = {
    "sync_scopes": """cluster_id string, schema_name string, environment_id string,
        sync_mode string, bucket_uri string""",
    "topic_pages": _PAGES_SCHEMA,
    "tag_pages": _PAGES_SCHEMA,
    "source_tables": f"""entry_id bigint, schema_name string, table_name string,
        storage_location string, table_format string, table_columns {COLUMN_LIST_TYPE}""",
    "catalog_tables": f"""schema_name string, table_name string, table_type string,
        table_format string, table_comment string, table_columns {COLUMN_LIST_TYPE},
        created_at timestamp, altered_at timestamp""",
    "catalog_tags": "schema_name string, table_name string, tag_key string, tag_value string",
    "tag_manifests": """schema_name string, table_name string, manifest_kind string,
        manifest_text string""",
    "tag_outcomes": """schema_name string, table_name string, attempt_no int, set_ok boolean,
        unset_ok boolean, error_text string""",
    "storage_objects": """bucket_uri string, object_key string, size_bytes bigint,
        modified_at timestamp""",
    "metadata_files": "bucket_uri string, object_key string, body string",
    "storage_events": """event_id bigint, bucket_uri string, object_key string,
        event_type string, size_bytes bigint, event_time timestamp, sent_at timestamp""",
    "phase_readings": """reading_id bigint, cluster_id string, topic_name string, phase string,
        observed_at timestamp, sent_at timestamp""",
    "commit_reports": """report_id bigint, cluster_id string, topic_name string,
        committed_at timestamp""",
}


@dataclass(frozen=True)
class Inputs:
    """Reader for input tables stored at ``<folder>/<name>.parquet``, as a file or a directory."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def read_if_landed(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist."""
        return (
            self.read(name)
            if self._has(name)
            else self.spark.createDataFrame([], SCHEMAS[name])
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, processing the oldest files first."""
        if not self._has(name):
            raise FileNotFoundError(f"{self.folder}/{name}.parquet")
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source rejects a single-file path, but a glob works for files and directories.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def scopes(self, modes: Sequence[str] | None = None) -> DataFrame:
        """Return the sync scopes, optionally filtered by sync mode."""
        scopes = self.read("sync_scopes")
        return (
            scopes if modes is None else scopes.filter(F.col("sync_mode").isin(*modes))
        )

    def _has(self, name: str) -> bool:
        return Folder(self.spark, self.folder).exists(f"{name}.parquet")
