"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives the executors that made it, cuts the lineage of long plans, and gives
the optimizer a measured size where it would otherwise guess.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from uuid import uuid4
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from lakerecon.session import overridden
from lakerecon.sources.files import TemporaryFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_written_tables: WeakSet[DataFrame] = WeakSet()
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this library's subdirectory of the cluster's shared checkpoint directory."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="lakerecon-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/lakerecon"


def write_table(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write Parquet to ``path``, which must not exist, and return a DataFrame backed by it.

    Shuffle files are no longer needed after the write, so eager shuffle cleanup is enabled.
    """
    with overridden(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.options(**options).parquet(path)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _written_tables.add(written_df)
    return written_df


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a temporary table for reuse, unless already materialized.

    The table is deleted when the enclosing ``scratch_scope`` exits, or otherwise at application exit.
    """
    return (
        rows
        if rows in _written_tables
        else write_table(rows, new_table_path(rows.sparkSession))
    )


def new_table_path(spark: SparkSession) -> str:
    """Return a unique table path in the current scratch directory."""
    folder = _scoped_folder.get() or _get_application_folder(
        spark, get_shared_folder(spark)
    )
    return f"{folder.uri}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's temporary tables on exit so they do not accumulate in long sessions."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


@lru_cache(maxsize=8)
def _get_application_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, parent)
    folder.remove_at_exit()
    return folder
