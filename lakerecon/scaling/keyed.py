"""Utilities for keyed tables: deduplication, upserts and deletes."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETED_COLUMN = "is_deleted"


def keep_last(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Deduplicate by key, keeping the last row by ``order_by`` and adding any ``aggregates``.

    Uses an aggregate instead of a window so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    last_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("winner")
    grouped = df.groupBy(*key_cols).agg(last_row, *aggregates)
    return grouped.select(*key_cols, "winner.*", *grouped.columns[len(key_cols) + 1 :])


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def to_upserts(df: DataFrame) -> DataFrame:
    """Mark rows as upserts, which insert or replace rows by key."""
    return df.withColumn(DELETED_COLUMN, F.lit(False))


def to_deletes(df: DataFrame) -> DataFrame:
    """Mark rows as deletes (tombstones) for their keys."""
    return df.withColumn(DELETED_COLUMN, F.lit(True))


def apply_edits(df: DataFrame, edits: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Apply upserts and deletes to ``df``. ``edits`` must have at most one row per key."""
    unchanged = df.join(edits.select(*key_cols), list(key_cols), "left_anti")
    return unchanged.select(*df.columns).union(
        edits.filter(~F.col(DELETED_COLUMN)).select(*df.columns)
    )
