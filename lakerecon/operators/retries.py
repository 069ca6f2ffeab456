"""Compute the retries needed for a catalog to accept every tag write.

A rejected write leaves its changes pending: rejected values are still desired, and keys whose
removal was rejected stay owned. Each of a table's two writes (set and unset) is therefore retried
unchanged until it succeeds, so all retries can be computed in one pass instead of one sync per
attempt.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerecon.model import FORGET, TABLE_KEY, UNSET
from lakerecon.operators.registry import has_action
from lakerecon.operators.tags import is_set


def find_first_successful_attempts(outcomes: DataFrame) -> DataFrame:
    """Return each table's first successful set and unset attempts as ``set_at`` and ``unset_at``.

    An attempt with no recorded outcome succeeds, so the only candidates are the first attempt and
    those immediately after a recorded one.
    """
    recorded_attempt = F.col("attempt_no").cast("bigint")
    candidates = outcomes.filter(recorded_attempt >= 1).withColumn(
        "attempt", F.explode(F.array(F.lit(1), recorded_attempt, recorded_attempt + 1))
    )

    def is_successful(flag: str) -> Column:
        return F.count_if((recorded_attempt == F.col("attempt")) & ~F.col(flag)) == 0

    return (
        candidates.groupBy(*TABLE_KEY, "attempt")
        .agg(
            is_successful("set_ok").alias("sets"),
            is_successful("unset_ok").alias("unsets"),
        )
        .groupBy(*TABLE_KEY)
        .agg(
            F.min(F.when(F.col("sets"), F.col("attempt"))).alias("set_at"),
            F.min(F.when(F.col("unsets"), F.col("attempt"))).alias("unset_at"),
        )
    )


def build_retry_report(
    tables: DataFrame, changes: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Count each table's syncs, changes and failed writes until convergence, and its final tags."""
    counts = changes.groupBy(*TABLE_KEY).agg(
        F.count_if(is_set()).alias("to_set"),
        F.count_if(has_action(UNSET)).alias("to_unset"),
        F.count_if(~has_action(UNSET, FORGET)).alias("tags_after"),
    )

    def count_attempts(pending_column: str, first_success_column: str) -> Column:
        return F.when(F.col(pending_column) > 0, F.col(first_success_column)).otherwise(
            0
        )

    def count_failures(attempts: Column) -> Column:
        return F.greatest(attempts - 1, F.lit(0))

    set_attempts = count_attempts("to_set", "set_at")
    unset_attempts = count_attempts("to_unset", "unset_at")
    return (
        tables.join(counts, TABLE_KEY, "left")
        .join(find_first_successful_attempts(outcomes), TABLE_KEY, "left")
        .fillna(
            {"to_set": 0, "to_unset": 0, "tags_after": 0, "set_at": 1, "unset_at": 1}
        )
        .select(
            *TABLE_KEY,
            F.greatest(set_attempts, unset_attempts).cast("int").alias("rounds"),
            (set_attempts * F.col("to_set") + unset_attempts * F.col("to_unset")).alias(
                "changes_tried"
            ),
            (count_failures(set_attempts) + count_failures(unset_attempts)).alias(
                "failed_writes"
            ),
            "tags_after",
        )
    )
