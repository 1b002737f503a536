"""Connected components of a graph of any size, by alternating large-star and small-star steps.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond" (2014).
No step increases the edge count, and a node's neighbours are only aggregated to their minimum, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    when,
)

from panelkit.llm.frames import record
from panelkit.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the smallest id it is connected to, as ``component``.

    The smallest node of each component is omitted from the result.
    """
    id_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("component")
    )
    edges = materialize(edges.filter("node != component").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))).distinct())
    return edges


def _find_min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    """Return each node, as ``key_col``, with its minimum neighbour, as ``lowest``.

    The result is materialized so that both sides of the next join are plain shuffles, whose skewed keys Spark splits.
    """
    return materialize(
        edges.groupBy(col("node").alias(key_col)).agg(
            F.min("component").alias("lowest")
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of every edge with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = edges.join(_find_min_neighbours(edges, "component"), "component", "left")
    return joined.select("node", coalesce("lowest", "component").alias("component"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    source = when(col("component") == col("lowest"), col("node")).otherwise(
        col("component")
    )
    joined = edges.join(_find_min_neighbours(edges, "node"), "node")
    return joined.select(source.alias("node"), col("lowest").alias("component"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a smaller one has no other edge."""
    ends = array(
        record(id=col("node"), points=lit(True)),
        record(id=col("component"), points=lit(False)),
    )
    degrees = (
        edges.select(inline(ends))
        .groupBy("id")
        .agg(count("*").alias("edges"), F.max("points").alias("leaf"))
    )
    return degrees.filter("leaf AND edges > 1").count() == 0
