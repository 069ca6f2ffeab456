"""SparkSession setup for the CLI. Jobs can also run on any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark records only the average shuffle block size, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A full tag page is about 100 kB, so the default of 4096 rows would use 400 MB per task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # A run generates several hundred classes, which thrashes the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_overrides_lock = Lock()
# Maps (session, config key) to (number of active overrides, original value).
_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}


def build_session(
    app_name: str = "lakerecon",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the ``spark-submit`` setting applies."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config, restoring it when the last thread overriding that key exits."""
    with _overrides_lock:
        ref_count, original = _overrides.get((spark, key)) or (
            0,
            spark.conf.get(key, None),
        )
        _overrides[spark, key] = ref_count + 1, original
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _overrides_lock:
            ref_count, original = _overrides.pop((spark, key))
            if ref_count > 1:
                _overrides[spark, key] = ref_count - 1, original
            elif original is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original)
