"""Column expressions for storage locations and the commit files that identify table folders."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakerecon.model import DELTA, ICEBERG

# URI schemes of the object stores supported for external tables.
LAKE_SCHEMES = ("s3://", "s3a://", "abfss://", "gs://")

# Patterns for the last two segments of a commit file's object key, by table format.
DELTA_COMMIT_PATTERN = r"_delta_log/[0-9]{20}\.json"
ICEBERG_COMMIT_PATTERN = r"metadata/v[0-9]+\.metadata\.json"


def has_lake_scheme(
    location: Column | str, schemes: Sequence[str] = LAKE_SCHEMES
) -> Column:
    """Check whether the location uses a supported object store scheme. False for null."""
    pattern = rf"\A(?:{'|'.join(map(re.escape, schemes))})"
    return F.coalesce(F.rlike(location, F.lit(pattern)), F.lit(False))


def strip_trailing_slashes(location: Column | str) -> Column:
    """Strip trailing slashes so that locations from different systems can be compared."""
    return F.rtrim(location, F.lit("/"))


def parent_folder(path: Column | str, levels: int = 1) -> Column:
    """Return the path without its last ``levels`` segments, or an empty string if none remain."""
    suffix = F.substring_index(path, "/", -levels)
    return F.left(path, F.length(path) - F.length(suffix) - 1)


def segment_count(path: Column | str) -> Column:
    """Count a path's slash-separated segments, including empty ones."""
    return F.array_size(F.split(path, "/"))


def first_segments(path: Column | str, count: Column | str) -> Column:
    """Truncate the path to its first ``count`` segments."""
    return F.call_function("substring_index", path, F.lit("/"), count)


def is_commit_file(key: Column) -> Column:
    """Check whether an object key is a Delta or Iceberg commit file under a table folder."""
    suffix = F.substring_index(key, "/", -2)
    matches_pattern = suffix.rlike(
        rf"\A(?:{DELTA_COMMIT_PATTERN}|{ICEBERG_COMMIT_PATTERN})\z"
    )
    is_in_folder = F.octet_length(key) > F.octet_length(suffix) + 1
    # The endswith predicate is pushed down to the Parquet scan, so most keys skip the other checks.
    return (
        key.endswith(".json")
        & matches_pattern
        & is_in_folder
        & (commit_version(key) >= 0)
    )


def commit_format(key: Column) -> Column:
    """Return the table format of a commit file."""
    return F.when(key.endswith(".metadata.json"), ICEBERG).otherwise(DELTA)


def commit_folder(key: Column) -> Column:
    """Return the table folder of a commit file, relative to its bucket."""
    return parent_folder(key, levels=2)


def commit_version(key: Column) -> Column:
    """Extract the version number from a commit file's name; null if it overflows a bigint."""
    stem = F.substring_index(F.substring_index(key, "/", -1), ".", 1)
    return F.ltrim(stem, F.lit("v")).try_cast("bigint")
