"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of the longest chain. The root of a large component ends
up on all of its edges, so every join treats it as a hot key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from airwarden.operators.joins import lookup_join
from airwarden.sources.storage import snapshot


def link_to_lowest(edges: DataFrame) -> DataFrame:
    """Map each node to the lowest node in its connected component.

    `edges` and the result have the columns `node` and `root`, with `root` < `node`. The lowest
    node of a component has no row. `edges` is read several times, so it should be cheap to compute.
    """
    while not _has_converged(edges):
        edges = snapshot(_small_star(snapshot(_large_star(edges))))
    return edges


def _has_converged(edges: DataFrame) -> bool:
    """Check that no node has multiple roots and no root has a root of its own."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("as_node", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.sum("as_node").alias("n_roots"), count("*").alias("degree")
    )
    return degrees.filter((col("n_roots") > 0) & (col("degree") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the lowest node in its neighbourhood."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = lookup_join(
        edges, min_roots.withColumnRenamed("node", "root"), ["root"], "left"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    other_roots = lookup_join(
        edges, min_roots, ["node"], condition=col("root") > col("lowest")
    )
    return (
        min_roots.union(other_roots.select("root", "lowest"))
        .toDF("node", "root")
        .distinct()
    )
