"""Depth-first ordering of reply trees, for threads of any size or depth.

A *branch* is a chain of consecutive messages, each replying to the previous one. It stays
contiguous, so only branches need ordering. An Euler tour enters and exits every branch once. Each
step's predecessor follows from the branch's parent, siblings and children alone, and pointer
jumping computes the cumulative message count in a logarithmic number of joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerecon.scaling.joins import skew_safe_join
from lakerecon.scaling.ordered import (
    agg_preceding,
    next_row,
    previous_row,
    with_running_values,
)
from lakerecon.sources.scratch import materialize


def add_depth_first_positions(replies: DataFrame) -> DataFrame:
    """Add each message's zero-based ``position`` in a preorder traversal of its thread.

    ``replies`` must have ``thread``, ``number`` and ``parent`` columns. Numbers start at 1 in each
    thread, and every message but the first has a parent with a smaller number.
    """
    number = F.col("number")
    head = F.when(~F.col("parent").eqNullSafe(number - 1), number)
    with_heads = with_running_values(
        replies, ["thread"], ["number"], last_head=agg_preceding(F.max, head)
    )
    messages = materialize(
        with_heads.select(
            *replies.columns, F.coalesce(head, "last_head").alias("branch")
        )
    )

    entry_steps = _rank_by_pointer_jumping(_build_euler_tour(messages)).filter(
        "step > 0"
    )
    offsets = entry_steps.select("thread", F.col("step").alias("branch"), "passed")
    position = F.zeroifnull("passed") + number - F.col("branch")
    with_offsets = skew_safe_join(messages, offsets, ["branch", "thread"], "left")
    return with_offsets.select(*replies.columns, position.alias("position"))


def _build_euler_tour(messages: DataFrame) -> DataFrame:
    """Return each ``step``, its ``previous`` step and the message count between them (``passed``).

    Step ``n`` enters the branch starting at message ``n``, and step ``-n`` exits it. Every tour
    starts by entering the root branch, so that step is represented as null instead of 1.
    """
    branch = F.col("branch")
    lengths = messages.groupBy("thread", "branch").agg(F.count("*").alias("length"))
    parent_branches = skew_safe_join(messages, lengths, ["branch", "thread"]).select(
        "thread",
        F.col("number").alias("parent"),
        F.struct("branch", "length").alias("stem"),
    )
    heads = messages.filter("number = branch AND number > 1").select(
        "thread", "branch", "parent"
    )
    child_branches = skew_safe_join(
        heads.join(lengths, ["thread", "branch"]), parent_branches, ["parent", "thread"]
    )
    # The tour descends the whole parent branch (`stem`), then visits children while backtracking.
    siblings = with_running_values(
        materialize(child_branches.withColumn("met_at", -F.col("parent"))),
        ["thread", "stem"],
        ["met_at", "branch"],
        elder=previous_row("branch"),
        younger=next_row("branch"),
    )
    siblings = materialize(siblings)

    entry_steps = siblings.select(
        "thread",
        branch,
        F.coalesce(-F.col("elder.branch"), F.nullif("stem.branch", F.lit(1))),
        F.when(F.col("elder").isNull(), F.col("stem.length")).otherwise(0),
    )
    last_children = siblings.filter("younger IS NULL").select(
        "thread", F.col("stem.branch"), branch.alias("last_fork")
    )
    exit_steps = siblings.join(last_children, ["thread", "branch"], "left").select(
        "thread",
        -branch,
        F.coalesce(-F.col("last_fork"), branch),
        F.when(F.col("last_fork").isNull(), F.col("length")).otherwise(0),
    )
    return entry_steps.union(exit_steps).toDF("thread", "step", "previous", "passed")


def _rank_by_pointer_jumping(steps: DataFrame) -> DataFrame:
    """Apply pointer jumping until ``passed`` is the cumulative count from the start of the tour."""
    steps = materialize(steps)
    while not (unresolved := steps.filter("previous IS NOT NULL")).isEmpty():
        predecessors = steps.toDF("thread", "previous", "before_that", "passed_before")
        updated = unresolved.join(predecessors, ["thread", "previous"]).select(
            "thread", "step", "before_that", F.col("passed") + F.col("passed_before")
        )
        steps = materialize(steps.filter("previous IS NULL").union(updated))
    return steps
