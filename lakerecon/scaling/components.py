"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each iteration
roughly halves path lengths and never increases the edge count. Even high-degree nodes need only a
``min`` aggregate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerecon.scaling.joins import skew_safe_join
from lakerecon.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` has ``node`` and ``neighbour`` columns of any orderable type. Root nodes have
    no row of their own in the result.
    """
    edges = materialize(
        input_edges.filter(F.col("node") != F.col("neighbour"))
        .select(F.greatest("node", "neighbour"), F.least("node", "neighbour"))
        .toDF("high", "low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "root")


def _find_smallest_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return (
        edges.groupBy(F.col("high").alias("node"))
        .agg(F.min("low"))
        .toDF(node_col, "smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_safe_join(
        edges, _find_smallest_neighbours(edges, "low"), ["low"], "left"
    )
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = skew_safe_join(edges, _find_smallest_neighbours(edges, "high"), ["high"])
    return joined.select(high.alias("high"), F.col("smallest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
    unconverged = F.bool_or(F.col("end") == 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
