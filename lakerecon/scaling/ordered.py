"""Skew-safe window functions over ordered groups of any size.

A standard window processes each group in a single task. Here, rows are first range-partitioned into
blocks of roughly equal size, so a large group spans many blocks. Windows are evaluated within each
block, and one summary row per block propagates their values across block boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakerecon.sources.scratch import materialize

Aggregate = Callable[[Column | str], Column]

_BLOCK_COLUMN = "block_no"
_BLOCK_START_COLUMN = "opens_block"

# For each aggregate, the function that merges a block-local value with the block's carryover.
_COMBINE = {
    F.min: F.least,
    F.max: F.greatest,
    F.sum: lambda local, carryover: F.coalesce(local + carryover, local, carryover),
}


@dataclass(frozen=True, eq=False)
class CumulativeAggregate:
    """Aggregate over preceding or following rows. See ``agg_preceding`` and ``agg_following``."""

    aggregate: Aggregate
    value: Column | str
    looks_back: bool

    def over(
        self, value: Column | str, group_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Build the window expression. Lookahead reverses the sort to keep an expanding frame."""
        direction = F.asc if self.looks_back else F.desc
        window = Window.partitionBy(*group_by).orderBy(*map(direction, order_by))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def summary(self, _order_by: Sequence[str]) -> Column:
        """Return the block's partial aggregate, to propagate to other blocks."""
        return self.aggregate(self.value)

    def combine(self, local: Column, carryover: Column) -> Column:
        """Merge the block-local value with the carryover from the group's other blocks."""
        return _COMBINE[self.aggregate](local, carryover)


@dataclass(frozen=True, eq=False)
class AdjacentRow:
    """Column values from an adjacent row. See ``previous_row`` and ``next_row``."""

    value: Column
    looks_back: bool

    def over(
        self, value: Column | str, group_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Build the ``lag`` or ``lead`` window expression."""
        shifted = F.lag(value) if self.looks_back else F.lead(value)
        return shifted.over(Window.partitionBy(*group_by).orderBy(*order_by))

    def summary(self, order_by: Sequence[str]) -> Column:
        """Return the block's boundary row, to propagate to the adjacent block."""
        return (F.max_by if self.looks_back else F.min_by)(
            self.value, F.struct(*order_by)
        )

    def combine(self, local: Column, carryover: Column) -> Column:
        """Return the block-local value, falling back to the carryover at a block boundary."""
        return F.coalesce(local, carryover)


RunningValue = CumulativeAggregate | AdjacentRow


def agg_preceding(aggregate: Aggregate, value: Column | str) -> RunningValue:
    """Apply ``F.min``, ``F.max`` or ``F.sum`` to the group's preceding rows (null if none)."""
    return CumulativeAggregate(aggregate, value, looks_back=True)


def agg_following(aggregate: Aggregate, value: Column | str) -> RunningValue:
    """Apply ``F.min``, ``F.max`` or ``F.sum`` to the group's following rows (null if none)."""
    return CumulativeAggregate(aggregate, value, looks_back=False)


def previous_row(*columns: Column | str) -> RunningValue:
    """Select ``columns`` from the previous row as a struct (null for a group's first row)."""
    return AdjacentRow(F.struct(*columns), looks_back=True)


def next_row(*columns: Column | str) -> RunningValue:
    """Select ``columns`` from the next row as a struct (null for a group's last row)."""
    return AdjacentRow(F.struct(*columns), looks_back=False)


def with_running_values(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    **specs: RunningValue
) -> DataFrame:
    """Add one column for each running value in ``specs``.

    ``group_by`` columns must not be null. Ties in ``order_by`` are broken arbitrarily.
    """
    # Range boundaries are sampled, so materialize to keep them stable for both readers and retries.
    sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    # The lower 33 bits of this ID hold the row index within the partition.
    is_first = F.monotonically_increasing_id() % 2**33 == 0
    blocks = materialize(
        sorted_df.withColumns(
            {_BLOCK_COLUMN: F.spark_partition_id(), _BLOCK_START_COLUMN: is_first}
        )
    )
    block_key = [*group_by, _BLOCK_COLUMN]
    local_values = {
        name: spec.over(spec.value, block_key, order_by) for name, spec in specs.items()
    }

    block_count = len(blocks.inputFiles())
    if block_count <= 1:
        return blocks.withColumns(local_values).drop(_BLOCK_COLUMN, _BLOCK_START_COLUMN)

    # Each boundary splits at most one group, so there are at most two carryover rows per block.
    carryover = F.broadcast(_compute_block_carryover(blocks, group_by, order_by, specs))
    combined_values = {
        name: spec.combine(F.col(name), F.col("carried")[name])
        for name, spec in specs.items()
    }
    return (
        blocks.repartitionById(block_count, _BLOCK_COLUMN)
        .withColumns(local_values)
        .join(carryover, block_key, "left")
        .withColumns(combined_values)
        .select(*df.columns, *specs)
    )


def number_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a bigint column ``name`` with the 1-based row number within each group."""
    counted = with_running_values(
        df, group_by, order_by, **{name: agg_preceding(F.sum, F.lit(1))}
    )
    return counted.withColumn(name, F.zeroifnull(name) + 1)


def _compute_block_carryover(
    blocks: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    specs: dict[str, RunningValue],
) -> DataFrame:
    """Compute each block's carryover from other blocks, for groups that span multiple blocks."""
    if group_by:
        # A group that crosses a boundary starts the next block, so only those groups are needed.
        first_groups = blocks.filter(F.col(_BLOCK_START_COLUMN)).select(*group_by)
        blocks = blocks.join(F.broadcast(first_groups), list(group_by), "left_semi")
    summaries = blocks.groupBy(*group_by, _BLOCK_COLUMN).agg(
        *[spec.summary(order_by).alias(name) for name, spec in specs.items()]
    )
    carryover = F.struct(
        *[
            spec.over(name, group_by, [_BLOCK_COLUMN]).alias(name)
            for name, spec in specs.items()
        ]
    )
    block_count = F.count("*").over(Window.partitionBy(*group_by))
    return (
        summaries.select(
            *group_by,
            _BLOCK_COLUMN,
            carryover.alias("carried"),
            block_count.alias("spanned")
        )
        .filter("spanned > 1")
        .drop("spanned")
    )
