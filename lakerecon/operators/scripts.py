"""Change sets as ordered steps and SQL statements, for review or for replay on a catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerecon.functions import statements
from lakerecon.functions.tag_text import collect_sorted_tags
from lakerecon.model import ADD, DEFAULT_CATALOG, REMOVE, TABLE_KEY, UPDATE
from lakerecon.operators.registry import has_action, filter_pending_changes
from lakerecon.operators.tags import is_set, is_write
from lakerecon.scaling.keyed import union_by_name
from lakerecon.scaling.ordered import number_rows

# A schema's changes are applied in this order, and within each action by table name.
ACTION_ORDER = [ADD, UPDATE, REMOVE]
# After them come each table's statements about tags, in this order.
TAG_KIND_ORDER = ["set", "unset", "own"]

_DROP, _CREATE = 0, 1
_ORDER = ["action_rank", "table_name", "step"]


def _action_rank() -> Column:
    return F.array_position(F.lit(ACTION_ORDER), F.col("action")).alias("action_rank")


def sequence_changes(table_changes: DataFrame) -> DataFrame:
    """Number each schema's changes from 1, in the order in which they are applied."""
    ranked = filter_pending_changes(table_changes).select(
        *TABLE_KEY, "action", _action_rank()
    )
    numbered = number_rows(
        ranked, ["schema_name"], ["action_rank", "table_name"], "change_no"
    )
    return numbered.select("schema_name", "change_no", "table_name", "action")


def build_schema_script(
    schemas: DataFrame, catalog_name: str = DEFAULT_CATALOG
) -> DataFrame:
    """One statement per distinct ``schema_name``, to run before any other of that schema."""
    create = statements.create_schema(catalog_name).alias("statement")
    return schemas.select("schema_name").distinct().select("schema_name", create)


def table_script(
    table_changes: DataFrame, catalog_name: str = DEFAULT_CATALOG
) -> DataFrame:
    """Each schema's numbered statements. An update is a drop followed by a create."""
    # The text is built after numbering, which keeps it out of the shuffles.
    numbered = number_rows(
        _explode_table_steps(table_changes), ["schema_name"], _ORDER, "statement_no"
    )
    return numbered.select(
        "schema_name",
        "statement_no",
        "table_name",
        "action",
        _table_statement(catalog_name),
    )


def _explode_table_steps(table_changes: DataFrame) -> DataFrame:
    steps = (
        F.when(has_action(ADD), F.lit([_CREATE]))
        .when(has_action(UPDATE), F.lit([_DROP, _CREATE]))
        .otherwise(F.lit([_DROP]))
    )
    return filter_pending_changes(table_changes).select(
        "*", _action_rank(), F.explode(steps).alias("step")
    )


def _table_statement(catalog_name: str) -> Column:
    table = statements.qualified_table(catalog_name)
    create = statements.create_table(
        table, F.col("table_columns"), F.col("table_format"), F.col("new_location")
    )
    is_drop = F.col("step") == _DROP
    return (
        F.when(is_drop, statements.drop_table(table))
        .otherwise(create)
        .alias("statement")
    )


def tag_script(
    tag_changes: DataFrame,
    catalog_name: str = DEFAULT_CATALOG,
    syntax: statements.TagSyntax = statements.NATIVE_TAGS,
) -> DataFrame:
    """At most one ``set`` and one ``unset`` statement per table, with keys ascending."""
    parts = statements.qualified_table(catalog_name), F.col("tags"), syntax
    statement = F.when(F.col("kind") == "set", statements.set_tags(*parts)).otherwise(
        statements.unset_tags(*parts)
    )
    return (
        tag_changes.filter(is_write())
        .groupBy(*TABLE_KEY, F.when(is_set(), "set").otherwise("unset").alias("kind"))
        .agg(collect_sorted_tags(value="new_value").alias("tags"))
        .select(*TABLE_KEY, "kind", statement.alias("statement"))
    )


def build_ownership_script(
    key_lists: DataFrame, catalog_name: str = DEFAULT_CATALOG
) -> DataFrame:
    """One ``own`` statement per table, lest the next export show its ``keys`` as foreign."""
    own = statements.set_owned_tags(
        statements.qualified_table(catalog_name), F.col("keys")
    )
    return key_lists.select(
        *TABLE_KEY, F.lit("own").alias("kind"), own.alias("statement")
    )


def build_run_script(
    scopes: DataFrame,
    table_changes: DataFrame,
    tag_changes: DataFrame,
    key_lists: DataFrame,
    catalog_name: str = DEFAULT_CATALOG,
) -> DataFrame:
    """All statements of a run, numbered per schema: the schema, its tables, then their tags."""
    schemas = build_schema_script(scopes, catalog_name).withColumn(
        "kind", F.lit("schema")
    )
    tables = _explode_table_steps(table_changes).select(
        "schema_name",
        *_ORDER,
        F.lit("table").alias("kind"),
        _table_statement(catalog_name)
    )
    owning = build_ownership_script(key_lists, catalog_name)
    tagging = union_by_name(tag_script(tag_changes, catalog_name), owning)
    last = {
        "action_rank": F.lit(len(ACTION_ORDER) + 1),
        "step": F.array_position(F.lit(TAG_KIND_ORDER), F.col("kind")),
    }
    everything = union_by_name(schemas, tables, tagging.withColumns(last))
    numbered = number_rows(everything, ["schema_name"], _ORDER, "statement_no")
    return numbered.select(
        "schema_name", "statement_no", "kind", "table_name", "statement"
    )
