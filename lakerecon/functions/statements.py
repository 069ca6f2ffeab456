"""Build the DDL statements that apply a change set to a SQL catalog."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakerecon.functions.tag_text import join_items

OWNED_TAGS_PROPERTY = "owned_tags"


@dataclass(frozen=True)
class TagSyntax:
    """A catalog's SQL syntax for setting and unsetting tags."""

    set_clause: str
    unset_clause: str
    key_prefix: str = ""

    def key(self, tag: Column) -> Column:
        """Return the prefixed tag key as a SQL string literal."""
        return quote_string_literal(F.concat(F.lit(self.key_prefix), tag.key))


NATIVE_TAGS = TagSyntax("SET TAGS", "UNSET TAGS")
# Apache Spark has no native tags. The prefix avoids clashes with reserved properties like "owner".
TAGS_AS_PROPERTIES = TagSyntax(
    "SET TBLPROPERTIES", "UNSET TBLPROPERTIES IF EXISTS", "tag."
)


def quote_name(name: Column | str) -> Column:
    """Quote an identifier with backticks."""
    return F.concat(F.lit("`"), F.replace(name, F.lit("`"), F.lit("``")), F.lit("`"))


def quote_string_literal(text: Column | str) -> Column:
    """Quote a string literal, doubling quotes and backslashes (Spark SQL's escape character)."""
    return F.concat(F.lit("'"), F.regexp_replace(text, r"['\\]", "$0$0"), F.lit("'"))


def qualified_table(catalog_name: str) -> Column:
    """Build the fully qualified table name from the row's ``schema_name`` and ``table_name``."""
    parts = (F.lit(catalog_name), "schema_name", "table_name")
    return F.concat_ws(".", *map(quote_name, parts))


def create_catalog(catalog_name: str) -> Column:
    """Build a ``CREATE CATALOG IF NOT EXISTS`` statement."""
    return _join_sql_parts(
        "CREATE CATALOG IF NOT EXISTS", quote_name(F.lit(catalog_name))
    )


def create_schema(catalog_name: str) -> Column:
    """Build a ``CREATE SCHEMA IF NOT EXISTS`` statement for the row's ``schema_name``."""
    schema = F.concat_ws(
        ".", quote_name(F.lit(catalog_name)), quote_name("schema_name")
    )
    return _join_sql_parts("CREATE SCHEMA IF NOT EXISTS", schema)


def create_table(
    table: Column, columns: Column, table_format: Column, location: Column
) -> Column:
    """Build a statement that registers an external table.

    The location is also stored in the table comment for later runs to compare against.
    """
    column_list = join_items(
        columns,
        lambda column: F.concat_ws(" ", quote_name(column["name"]), column["type"]),
    )
    return _join_sql_parts(
        "CREATE TABLE IF NOT EXISTS",
        table,
        F.when(F.array_size(columns) > 0, _parenthesize(column_list)),
        "USING",
        table_format,
        "LOCATION",
        quote_string_literal(location),
        "COMMENT",
        quote_string_literal(location),
    )


def drop_table(table: Column) -> Column:
    """Build a ``DROP TABLE`` statement. An external table's data files are not deleted."""
    return _join_sql_parts("DROP TABLE IF EXISTS", table)


def refresh_table(table: Column) -> Column:
    """Build a ``REFRESH TABLE`` statement to load the table's latest metadata."""
    return _join_sql_parts("REFRESH TABLE", table)


def set_tags(table: Column, tags: Column, syntax: TagSyntax) -> Column:
    """Build a single statement that sets an array of ``(key, value)`` tags."""
    pairs = join_items(
        tags,
        lambda tag: _join_sql_parts(
            syntax.key(tag), "=", quote_string_literal(tag.value)
        ),
    )
    return _join_sql_parts(
        "ALTER TABLE", table, syntax.set_clause, _parenthesize(pairs)
    )


def unset_tags(table: Column, tags: Column, syntax: TagSyntax) -> Column:
    """Build a single statement that unsets the keys in an array of ``(key, value)`` tags."""
    keys = join_items(tags, syntax.key)
    return _join_sql_parts(
        "ALTER TABLE", table, syntax.unset_clause, _parenthesize(keys)
    )


def set_owned_tags(table: Column, keys: Column) -> Column:
    """Build a statement that stores an array of tag keys in the table's manifest property."""
    keys_literal = quote_string_literal(F.array_join(keys, ","))
    assignment = _join_sql_parts(
        quote_string_literal(F.lit(OWNED_TAGS_PROPERTY)), "=", keys_literal
    )
    return _join_sql_parts(
        "ALTER TABLE", table, "SET TBLPROPERTIES", _parenthesize(assignment)
    )


def _join_sql_parts(*parts: Column | str) -> Column:
    """Join keywords and columns with spaces, skipping nulls."""
    return F.concat_ws(" ", *map(F.lit, parts))


def _parenthesize(text: Column) -> Column:
    return F.concat(F.lit("("), text, F.lit(")"))
