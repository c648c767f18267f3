"""Join-based connected components, following Liu and Tarjan, "Simple Concurrent Labeling Algorithms" (2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its connected component.

    `input_edges` must have two non-null columns of the same orderable type. In each iteration, every node picks
    its smallest neighbour as its parent and shortcuts to its grandparent, and all other edges are redirected to
    their endpoints' parents. The edge count never grows, a chain converges in a logarithmic number of
    iterations, and roots with many children are salted to handle skew.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = materialize(edges.filter("node != root").withColumn("moved", lit(True)))
    while not edges.filter("moved").isEmpty():
        edges = materialize(_contract_edges(edges.drop("moved")))
    return edges.drop("moved")


def _contract_edges(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
    edges_with_parents = lookup_join(edges, parents.toDF("root", "above"), "root").join(
        parents, "node"
    )
    new_dst = coalesce("above", "root")
    is_parent_edge = col("root") == col("parent")
    new_src = when(is_parent_edge, col("node")).otherwise(col("parent"))
    updated_edges = edges_with_parents.filter(new_src != new_dst).select(
        greatest(new_src, new_dst).alias("node"),
        least(new_src, new_dst).alias("root"),
        (~is_parent_edge | col("above").isNotNull()).alias("moved"),
    )
    return updated_edges.groupBy("node", "root").agg(F.max("moved").alias("moved"))
