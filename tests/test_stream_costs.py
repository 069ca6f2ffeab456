"""Tests that a small micro-batch reads only a small fraction of the state, whatever its size."""

from hashlib import sha256

import pytest

from lakerecon.cli import JOBS
from lakerecon.sources.state import VersionedTables
from lakerecon.streaming.runner import Pace
from tests.support.landing import (
    LandingZone,
    delta_key,
    make_entity,
    make_event,
    make_tag_page,
    iceberg_key,
    make_topic_page,
    make_page,
    make_status_reading,
    make_scope,
    table,
    topic,
)

STREAMING_JOBS = [name for name, job in JOBS.items() if "pace" in job.__annotations__]
CLUSTERS, TABLES_EACH = 400, 100
METADATA_JSON = '{"schemas": [{"schema-id": 0, "fields": []}]}'


@pytest.fixture(scope="module")
def much_then_little(spark, tmp_path_factory):
    """Write two files per streaming source: one for many tables, then one for a single table."""
    landing = LandingZone(tmp_path_factory.mktemp("costs"))
    table_names = {
        f"c{n}": [sha256(f"{n} {m}".encode()).hexdigest() for m in range(TABLES_EACH)]
        for n in range(CLUSTERS)
    }
    topics = list(
        enumerate(
            (cluster, name) for cluster in table_names for name in table_names[cluster]
        )
    )
    landing.add("sync_scopes", *[make_scope(c, c) for c in table_names])
    landing.add(
        "sync_scopes", *[make_scope(f"t{c}", f"t{c}", "tags") for c in table_names]
    )
    landing.add(
        "catalog_tables", *[table(name, schema=f"t{c}") for _, (c, name) in topics]
    )
    metadata_files = [
        ("s3://b", iceberg_key(name, 1), METADATA_JSON) for _, (_, name) in topics
    ]
    landing.add("metadata_files", *metadata_files)

    for batch_no, batch_topics in enumerate([topics, topics[777:778]], 1):
        clusters, first_id = {
            cluster for _, (cluster, _) in batch_topics
        }, batch_no * 10**6
        landing.add(
            "topic_pages",
            *[
                make_topic_page(
                    *map(topic, table_names[c]), cluster=c, snapshot=batch_no
                )
                for c in clusters
            ],
            *[
                make_page(None, name, batch_no, ok=False)
                for _, (_, name) in batch_topics
            ],
        )
        entities = {
            f"t{c}": [
                make_entity(name, f"k{batch_no}", cluster=f"t{c}")
                for name in table_names[c]
            ]
            for c in clusters
        }
        landing.add(
            "tag_pages",
            *[
                make_tag_page(*entities[c], cluster=c, snapshot=batch_no)
                for c in entities
            ],
        )
        landing.add(
            "storage_events",
            *[
                make_event(first_id + n, delta_key(name, 0), -batch_no)
                for n, (_, name) in batch_topics
            ],
            *[
                make_event(-first_id - n, iceberg_key(name, 1), batch_no)
                for n, (_, name) in batch_topics
            ],
        )
        readings = [
            make_status_reading(first_id + n, name, "RUNNING", 9 - batch_no, c)
            for n, (c, name) in batch_topics
        ]
        landing.add("phase_readings", *readings)
    return landing.path


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_small_batch_reads_small_fraction_of_state(
    spark, much_then_little, tmp_path, monkeypatch, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    # Vectored reads bypass the FileSystem statistics, and read-ahead buffering inflates them.
    session.conf.set("fs.file.impl.disable.cache", "true")
    session.conf.set("io.file.buffer.size", "4096")
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    original_publish = VersionedTables.publish
    bytes_read = []

    def publish_spy(store, version):
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        bytes_read.append(sum(stats.getBytesRead() for stats in fs_stats))
        original_publish(store, version)

    monkeypatch.setattr(VersionedTables, "publish", publish_spy)
    JOBS[name](session, much_then_little, tmp_path, Pace(files_per_batch=1))
    after_large_batch, after_small_batch = bytes_read
    stored_bytes = sum(
        file.stat().st_size for file in tmp_path.rglob("*") if file.is_file()
    )
    assert 0 < after_small_batch - after_large_batch < stored_bytes / 5
