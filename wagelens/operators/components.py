"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The iteration count
is logarithmic in the length of the longest path, and the edge count never increases. Edges are
always directed from a ``node`` to a smaller ``neighbour``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.operators.distribution import GroupSummary
from wagelens.workspace import checkpoint, checkpoint_to_parquet


def _summarize_neighbourhoods(edges: DataFrame) -> GroupSummary:
    """Compute each node's ``degree`` and the minimum of itself and its neighbours (``least``)."""
    summary = edges.groupBy("node").agg(
        F.least("node", F.min("neighbour")).alias("least"), F.count("*").alias("degree")
    )
    return GroupSummary(checkpoint(summary), ["node"], "degree")


def _large_star(symmetric_edges: DataFrame, neighbourhoods: GroupSummary) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    larger_neighbours = symmetric_edges.filter(F.col("neighbour") > F.col("node"))
    joined = neighbourhoods.join_to(larger_neighbours, spread_by="neighbour")
    return joined.select(
        F.col("neighbour").alias("node"), F.col("least").alias("neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    endpoint = F.explode(F.array("node", "neighbour")).alias("node")
    return (
        _summarize_neighbourhoods(edges)
        .join_to(edges, spread_by="neighbour")
        .select(endpoint, F.col("least").alias("neighbour"))
        .filter(F.col("node") != F.col("neighbour"))
        .distinct()
    )


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each ``node`` to its ``component`` root (the minimum node). Roots are omitted."""
    edges = checkpoint(
        input_edges.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("neighbour"),
        )
        .distinct()
    )
    # Converged when every component is a star: each node with a smaller neighbour has degree 1.
    is_unconverged = (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    while True:
        symmetric_edges = edges.union(edges.select("neighbour", "node"))
        neighbourhoods = _summarize_neighbourhoods(symmetric_edges)
        if neighbourhoods.summary.filter(is_unconverged).isEmpty():
            return edges.withColumnRenamed("neighbour", "component")
        edges = checkpoint_to_parquet(
            _small_star(_large_star(symmetric_edges, neighbourhoods))
        )
