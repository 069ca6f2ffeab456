"""Validate, normalize and parse schema, table, column and topic names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names that are safe as backtick-quoted SQL identifiers. A "$" anchor would allow a final newline.
SAFE_NAME_PATTERN = r"\A[A-Za-z0-9_-]+\z"


def is_safe_name(name: Column | str) -> Column:
    """Check that the name contains only ASCII letters, digits, ``_`` and ``-``. False for null."""
    return F.coalesce(F.rlike(name, F.lit(SAFE_NAME_PATTERN)), F.lit(False))


def fold_case(name: Column | str) -> Column:
    """Lowercase ASCII letters only, as case-insensitive catalogs do."""
    is_ascii = F.length(name) == F.octet_length(name)
    # lower() is much faster than translate() and gives the same result for ASCII input.
    return F.when(is_ascii, F.lower(name)).otherwise(
        F.translate(name, ascii_uppercase, ascii_lowercase)
    )


def extract_cluster_topic(qualified_name: Column, cluster_id: Column) -> Column:
    """Extract the topic from a ``service:cluster:topic`` name.

    Returns null if the cluster does not match or the name has fewer than three parts. The topic
    itself may contain colons.
    """
    parts = F.split(qualified_name, ":", 3)
    return F.when(F.get(parts, 1) == cluster_id, F.get(parts, 2))
