"""Joins on skewed keys, where one cluster, schema or location may hold a third of all rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OPTIMIZER_BARRIER_COLUMN = "key_parity"


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed ``df`` to a ``lookup_df`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition of ``df`` across tasks and replicates
    only the matching partition of ``lookup_df``. This applies only if no upstream or downstream
    operator shares the join's partitioning, which an extra derived join key guarantees. A
    downstream aggregation then partially aggregates the hot key before its own shuffle.

    A lookup table within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast instead, unless it
    has array or map columns. These compress so well that on-disk size does not predict memory use.

    ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    if any(
        "array<" in type_name or "map<" in type_name
        for _, type_name in lookup_df.dtypes
    ):
        lookup_df = lookup_df.hint("merge")
    derived_key = F.hash(F.col(on[0]).cast("string")) < 0
    df, lookup_df = (
        side.withColumn(_OPTIMIZER_BARRIER_COLUMN, derived_key)
        for side in (df, lookup_df)
    )
    return df.join(lookup_df, [*on, _OPTIMIZER_BARRIER_COLUMN], how).drop(
        _OPTIMIZER_BARRIER_COLUMN
    )


def matching(df: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join key is in ``lookup_df`` (left semi join)."""
    return skew_safe_join(df, lookup_df.select(*on), on, "left_semi")


def not_matching(df: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join key is not in ``lookup_df`` (left anti join)."""
    return skew_safe_join(df, lookup_df.select(*on), on, "left_anti")


def filter_by_batch_keys(
    df: DataFrame, batch_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``df``, which has one row per key, to the keys present in ``batch_df``.

    Spark broadcasts the keys of a small batch, so a large table is scanned but not shuffled. An
    outer or anti join from the batch to the whole table would have to shuffle it.
    """
    return df.join(batch_df.select(*on).distinct(), list(on), "left_semi")
