"""A test landing zone and helpers for building input rows."""

import json
import os
import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakerecon.sources.inputs import SCHEMAS

START_TIME = datetime(2025, 3, 3, tzinfo=UTC)


class LandingZone:
    """An input directory where each ``add`` writes a new Parquet file with an increasing mtime."""

    def __init__(self, input_dir: Path):
        self.folder = input_dir
        self.path = str(input_dir)
        self._files = 0
        self._opened_at = time.time() - 3600
        for name in SCHEMAS:
            (input_dir / f"{name}.parquet").mkdir(parents=True)

    def add(self, name: str, *rows: tuple) -> None:
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        self._files += 1
        target_path = self.folder / f"{name}.parquet" / f"part-{self._files:04}.parquet"
        staging_path = self.folder / "draft"
        pq.write_table(pa.Table.from_pylist(records, schema), staging_path)
        os.utime(staging_path, (self._opened_at + self._files,) * 2)
        staging_path.rename(target_path)


def timestamp_at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def make_scope(
    cluster="c", schema="s", mode="tables_and_tags", bucket=None, environment="e"
) -> tuple:
    return cluster, schema, environment, mode, bucket


def topic(name, location=..., phase="RUNNING", formats=("DELTA",)) -> dict:
    storage = {"table_path": f"s3://b/{name}" if location is ... else location}
    spec = {"display_name": name, "table_formats": formats, "storage": storage}
    return {"spec": spec, "status": {"phase": phase}}


def make_page(body, cluster="c", snapshot=1, page_no=0, ok=True, status=200) -> tuple:
    text = json.dumps(body) if isinstance(body, dict) else body
    return (
        cluster,
        snapshot,
        page_no,
        timestamp_at(snapshot * 60 + page_no),
        ok,
        status,
        text,
    )


def make_topic_page(*topics, more=False, **kwargs) -> tuple:
    return make_page(
        {"data": topics, "metadata": {"next": "?page" if more else None}}, **kwargs
    )


def make_entity(name, *labels, cluster="c", **attributes) -> dict:
    metadata = [{"name": key, "value": value} for key, value in attributes.items()]
    return {
        "qualifiedName": f"svc:{cluster}:{name}",
        "tags": labels,
        "business_metadata": metadata,
    }


def make_tag_page(*entities, **kwargs) -> tuple:
    return make_page({"data": {"kafka_topic": entities}}, **kwargs)


def columns(*names: str) -> list[dict]:
    return [{"name": name, "type": "string", "nullable": True} for name in names]


def table(
    name, comment=..., schema="s", kind="EXTERNAL", table_format="DELTA", cols=None
) -> tuple:
    location = f"s3://b/{name}" if comment is ... else comment
    return (
        schema,
        name,
        kind,
        table_format,
        location,
        cols,
        timestamp_at(0),
        timestamp_at(0),
    )


def delta_key(table_dir: str, version: int) -> str:
    return f"{table_dir}/_delta_log/{version:020}.json"


def iceberg_key(table_dir: str, version: int | str) -> str:
    return f"{table_dir}/metadata/v{version}.metadata.json"


def make_event(
    event_id, key, minute, kind="created", bucket="s3://b", delay=0.0
) -> tuple:
    return (
        event_id,
        bucket,
        key,
        kind,
        1,
        timestamp_at(minute),
        timestamp_at(minute + delay),
    )


def make_status_reading(
    reading_id, name, phase, minute, cluster="c", delay=0.0
) -> tuple:
    return (
        reading_id,
        cluster,
        name,
        phase,
        timestamp_at(minute),
        timestamp_at(minute + delay),
    )
