"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftermath.llm.frames import join_salted, collect_salts, checkpoint_and_cleanup


def component_roots(edges: DataFrame) -> DataFrame:
    """Given edges (`node`, `other`), map each `node` to `root`, the minimum node in its component.

    Roots are omitted from the result. The edge count never grows, each step roughly halves path
    lengths, and iteration stops when every component is a star.
    """
    edges = edges.filter("node != other")
    while not _is_star_forest(edges):
        edges = checkpoint_and_cleanup(_small_star(_large_star(edges)).distinct())
    return (
        _symmetrize_edges(edges)
        .filter("other < node")
        .withColumnRenamed("other", "root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    node_stats = by_node.agg(
        F.min("other").alias("lowest"), F.count("*").alias("degree")
    )
    return node_stats.filter("lowest < node AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges))
        .filter("other > node")
        .select(F.col("other").alias("node"), F.least("node", "lowest").alias("other"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum. Requires `node` > `other`."""
    source = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return _with_min_neighbour(edges).select(
        source.alias("node"), F.col("lowest").alias("other")
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.min("other").alias("lowest"), collect_salts("other")
    )
    return join_salted(edges, min_neighbours, ["node"], "other")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))
