"""Helpers for writing tables sorted by key and looking up keys with predicate pushdown.

Parquet stores min/max statistics for each page, which Spark uses to skip pages that cannot match
a filter. A micro-batch therefore reads only the relevant pages, regardless of table size.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerecon.sources.scratch import new_table_path, write_table

ROWS_PER_PAGE = 256

# Above this many keys, a lookup would read much of the table anyway, so fall back to a full scan.
MAX_PUSHED_KEYS = 500
# Parquet evaluates longer IN lists using only their min and max values.
_VALUES_PER_LIST = 10


def small_page_options(rows: int = ROWS_PER_PAGE) -> dict[str, str]:
    """Return writer options that cap rows per page and keep page stats selective for long paths."""
    return {
        "parquet.page.row.count.limit": str(rows),
        "parquet.columnindex.truncate.length": "512",
    }


def range_partition_and_sort(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Range-partition by ``key`` into roughly equal partitions and sort within each one."""
    return rows.repartitionByRange(*key).sortWithinPartitions(*key)


def stage_in_order(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Materialize a DataFrame sorted by ``key`` for repeated lookups across micro-batches."""
    return write_table(
        range_partition_and_sort(rows, key),
        new_table_path(rows.sparkSession),
        **small_page_options()
    )


def build_pushdown_filter(batch_df: DataFrame, key_columns: Sequence[str]) -> Column:
    """Build a pushdown predicate for the batch's non-null keys. It may also match other rows."""
    keys = batch_df.select(*key_columns).dropna().distinct().take(MAX_PUSHED_KEYS + 1)
    if not 0 < len(keys) <= MAX_PUSHED_KEYS:
        return F.lit(bool(keys))

    def build_in_filter(column_name: str) -> Column:
        values = sorted({key[column_name] for key in keys})
        starts = range(0, len(values), _VALUES_PER_LIST)
        chunks = [values[start : start + _VALUES_PER_LIST] for start in starts]
        return reduce(operator.or_, map(F.col(column_name).isin, chunks))

    return reduce(operator.and_, map(build_in_filter, key_columns))
