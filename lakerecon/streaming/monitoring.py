"""Streaming jobs that report ready topics and service failures."""

from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerecon.functions.times import period_start
from lakerecon.model import TOPIC_KEY
from lakerecon.operators import pages, phases
from lakerecon.scaling.keyed import keep_last, union_by_name, to_upserts
from lakerecon.sources.inputs import SCHEMAS, Inputs
from lakerecon.sources.scratch import materialize
from lakerecon.sources.state import StoredTable, VersionedTables
from lakerecon.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    run_stream,
    upsert_streaming_aggregate,
)

LATEST_READINGS = StoredTable(
    "standing_readings", tuple(TOPIC_KEY), SCHEMAS["phase_readings"]
)
FETCH_ALARMS = StoredTable(
    "fetch_alarms",
    ("service", "hour_start"),
    """service string, hour_start timestamp, requests bigint, failures bigint, denied bigint,
    failing_clusters bigint""",
)

# Location (relative to the state directory) and schema of the messages that subscribers read.
READY_FOLDER = "ready_topics"
READY_MESSAGE_SCHEMA = """reading_id bigint, cluster_id string, topic_name string, observed_at timestamp,
    previous_phase string"""

# HTTP statuses that indicate an authentication or authorization failure rather than an outage.
DENIED_STATUSES = [401, 403]


def detect_ready_topics_stream(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append a message to ``<state_dir>/ready_topics`` when a topic transitions to running.

    Readings that arrive after a newer one are ignored, and messages are never retracted.
    """
    inputs = Inputs(spark, input_dir)
    store = VersionedTables(spark, state_dir)
    folder = store.folder

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_readings = materialize(batch_df)
        stored_readings = store.matching(LATEST_READINGS, new_readings, TOPIC_KEY)
        # Publish before committing state. A retried batch skips messages it already published.
        output_path = f"{READY_FOLDER}/{batch_id:010}"
        if not folder.exists(output_path):
            staging_path = f"drafts/{uuid4().hex}"
            messages = phases.detect_ready_transitions_on_arrival(
                new_readings, stored_readings
            )
            messages.write.parquet(f"{folder.uri}/{staging_path}")
            folder.publish(staging_path, output_path)
        latest_readings = keep_last(
            union_by_name(stored_readings, new_readings), TOPIC_KEY, phases.STATE_ORDER
        )
        store.commit(merge={LATEST_READINGS: to_upserts(latest_readings)})

    readings = inputs.stream("phase_readings", pace.files_per_batch).dropna(
        subset="topic_name"
    )
    run_stream("detect_ready_topics", readings, merge_batch, store, pace)
    batch_paths = (
        [f"{folder.uri}/{READY_FOLDER}/*"] if folder.exists(READY_FOLDER) else []
    )
    return spark.read.schema(READY_MESSAGE_SCHEMA).parquet(*batch_paths)


def fetch_alarms_stream(
    spark: SparkSession,
    input_dir: str,
    state_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one alarm per service and UTC hour with failed requests."""
    inputs = Inputs(spark, input_dir)
    store = VersionedTables(spark, state_dir)
    service_pages = pages.union_services(
        inputs.stream("topic_pages", pace.files_per_batch),
        inputs.stream("tag_pages", pace.files_per_batch),
    )
    # Each failure emits an extra row with a null request. Deduplication leaves one per service,
    # hour and cluster, so counting these rows gives the number of distinct failing clusters.
    request = F.struct("snapshot_id", "page_no", "ok", "http_status")
    request_entries = F.when(F.col("ok"), F.array(request)).otherwise(
        F.array(request, F.lit(None))
    )
    hour_start = period_start("fetched_at", timedelta(hours=1)).alias("hour_start")
    is_failure = ~F.col("request.ok")
    hourly_stats = (
        service_pages.select(
            "service",
            hour_start,
            "cluster_id",
            F.explode(request_entries).alias("request"),
        )
        .dropDuplicates()
        .groupBy(*FETCH_ALARMS.key)
        .agg(
            F.count("request").alias("requests"),
            F.count_if(is_failure).alias("failures"),
            F.count_if(
                is_failure & F.col("request.http_status").isin(DENIED_STATUSES)
            ).alias("denied"),
            F.count_if(F.col("request").isNull()).alias("failing_clusters"),
        )
    )
    return upsert_streaming_aggregate(
        "fetch_alarms", hourly_stats.filter("failures > 0"), FETCH_ALARMS, store, pace
    )
