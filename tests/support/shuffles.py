"""Helpers for inspecting shuffle exchanges in a DataFrame's physical plan."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def iter_shuffles(*dfs: DataFrame) -> Iterator[JavaObject]:
    """Yield shuffle exchanges from each DataFrame's final plan, or initial plan if not yet run."""
    nodes = [df._jdf.queryExecution().executedPlan() for df in dfs]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            yield node
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]


def find_shuffles_by_type(type_substring: str, *dfs: DataFrame) -> list[JavaObject]:
    """Return exchanges whose schema, such as ``struct<id:bigint>``, contains ``type_substring``."""
    return [
        node
        for node in iter_shuffles(*dfs)
        if type_substring in node.schema().catalogString()
    ]


def count_shuffled_rows(df: DataFrame, type_substring: str = "") -> int:
    """Execute ``df`` and count rows written by the exchanges ``find_shuffles_by_type`` matches."""
    df.collect()
    exchanges = find_shuffles_by_type(type_substring, df)
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )
