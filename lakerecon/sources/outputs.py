"""Writers for the reports, change sets and scripts consumed by users and downstream jobs."""

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from datetime import UTC, datetime
from functools import partial
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lakerecon.sources.scratch import get_shared_folder, write_table

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

_watched: ContextVar[dict[str, DataFrame] | None] = ContextVar("watched", default=None)


@contextmanager
def watch_outputs() -> Iterator[dict[str, DataFrame]]:
    """Capture the output tables written within this context, keeping the latest for each name."""
    token = _watched.set({})
    try:
        yield _watched.get()
    finally:
        _watched.reset(token)


def resolve_output_folder(spark: SparkSession, folder: str | None) -> str:
    """The given folder, or else a new one under ``spark.checkpoint.dir``."""
    return str(folder) if folder else f"{get_shared_folder(spark)}/output-{uuid4().hex}"


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks do not leave cores idle.

    Waits for all actions before returning or raising. Actions inherit the caller's job group.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


class RunOutput:
    """Writer for ``<output_dir>/runs/<start time>-<id>``. Earlier runs are never modified."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.root = resolve_output_folder(spark, output_dir)
        self.folder = (
            f"{self.root}/runs/{datetime.now(UTC):%Y%m%dT%H%M%S%fZ}-{uuid4().hex[:6]}"
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        logger.info("Writing %s/%s", self.folder, name)
        written_df = write_table(df, f"{self.folder}/{name}")
        if (captured_outputs := _watched.get()) is not None:
            captured_outputs[name] = written_df
        return written_df

    def write_texts(
        self, name: str, lines: DataFrame, partition_col: str, sort_col: str
    ) -> None:
        """Write ``line`` as partitioned text, sorted by ``sort_col`` across files in name order."""
        logger.info("Writing %s/%s", self.folder, name)
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        partitioned_df = lines.repartitionByRange(
            num_partitions, partition_col, sort_col
        )
        sorted_df = partitioned_df.sortWithinPartitions(partition_col, sort_col).select(
            partition_col, "line"
        )
        sorted_df.write.partitionBy(partition_col).text(f"{self.folder}/{name}")

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write tables concurrently and return the file-backed DataFrames in argument order."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return run_concurrently(self.spark, *writes)
