"""Distributed connected components for graphs that may not fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.skew import join_skewed_totals
from paylens.llm.staging import Stage


def _min_neighbors(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("component").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbor, if smaller."""
    joined_df = join_skewed_totals(
        edges_df,
        _min_neighbors(edges_df).toDF("component", "lowest"),
        "component",
        "left",
    )
    return joined_df.select(
        "node", F.coalesce("lowest", "component").alias("component")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to the smallest of them."""
    source_node = F.expr("if(component = lowest, node, component)")
    relinked_df = join_skewed_totals(edges_df, _min_neighbors(edges_df), "node").select(
        source_node, "lowest"
    )
    return relinked_df.toDF("node", "component").distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree one."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("component", "node")).alias("is_upper", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("n")
    )
    return degrees_df.filter("is_upper = 1 and n > 1").count() == 0


def connected_components(pairs_df: DataFrame, stage: Stage) -> DataFrame:
    """Map each ``node`` of a two-column integer edge list to the smallest id in its ``component``.

    The smallest node of each component is omitted. Large-star and small-star steps alternate until
    the graph is a star forest, which takes a logarithmic number of rounds in practice and never
    adds edges. Each step is an aggregation and a join, so adjacency lists are never collected.
    """
    left, right = (F.col(name) for name in pairs_df.columns)
    oriented_df = pairs_df.filter(left != right).select(
        F.greatest(left, right), F.least(left, right)
    )
    edges_df = stage(oriented_df.toDF("node", "component").distinct())
    while not _is_star_forest(edges_df):
        edges_df = stage(_small_star(_large_star(edges_df)))
    return edges_df
