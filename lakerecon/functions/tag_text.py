"""Column expressions for normalizing tag keys and formatting a table's tags."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the catalog forbids in tag keys: the listed punctuation and all Unicode whitespace.
KEY_SEPARATOR_PATTERN = r"[.,\-=/:';()`\p{Z}\x09-\x0d\x1c-\x1f\x85]+"
# Pattern a key must match after its separators are replaced.
VALID_KEY_PATTERN = r"\A[A-Za-z0-9_]+\z"


def clean_key(raw_key: Column | str) -> Column:
    """Replace each run of separators with ``_`` and strip ``_`` from both ends."""
    return F.btrim(F.regexp_replace(raw_key, KEY_SEPARATOR_PATTERN, "_"), F.lit("_"))


def is_valid_key(cleaned_key: Column) -> Column:
    """Check whether the catalog accepts a cleaned key."""
    return cleaned_key.rlike(VALID_KEY_PATTERN)


def drop_reason(cleaned_key: Column) -> Column:
    """Return the reason the catalog would reject a cleaned key, or null if the key is valid."""
    return F.when(cleaned_key == "", "empty").when(
        ~is_valid_key(cleaned_key), "bad_character"
    )


def collect_sorted_tags(
    key: Column | str = "tag_key", value: Column | str = "tag_value"
) -> Column:
    """Aggregate a table's tags into an array of ``(key, value)`` structs in ascending key order."""
    tag = F.named_struct(F.lit("key"), key, F.lit("value"), value)
    return F.sort_array(F.collect_list(tag))


def join_items(items: Column | str, format_item: Callable[[Column], Column]) -> Column:
    """Format each array element and join the results with a comma and a space."""
    return F.array_join(F.transform(items, format_item), ", ")


def format_tags(tags: Column | str) -> Column:
    """Format a ``collect_sorted_tags`` array as ``key=value, key=value`` for display."""
    return join_items(tags, lambda tag: F.concat(tag.key, F.lit("="), tag.value))
