"""Connected components of a graph that is spread over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with an edge, other than the roots; the root is its component's smallest node.

    ``edges`` has two columns of comparable ids.  Edges are rewritten towards smaller nodes, in turn from
    each node's larger and from its smaller neighbours, until every component is a star.  Each step deals the
    edges out by node once and writes no more of them than it read, so no component has to fit into one task.
    """
    a, b = edges.columns
    edges = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    neighbours = Window.partitionBy("node").orderBy("root")
    smallest, before = F.first("root").over(neighbours), F.lag("root").over(neighbours)
    while True:
        both = edges.select(F.inline(F.array(F.struct("node", "root"), F.struct(F.col("root").alias("node"), F.col("node").alias("root")))))
        met = both.withColumns({"least": smallest, "before": before}).where("before is null or before != root")
        # In a star every node but the root has one neighbour.
        state = Observation()
        met = met.observe(state, F.count_if(F.expr("least < node and before is not null")).alias("unsettled"))
        edges = met.where("root > node").select(F.col("root").alias("node"), F.least("least", "node").alias("root")).checkpoint()
        if not state.get["unsettled"]:
            return edges
        met = edges.withColumn("least", smallest)
        edges = met.select(F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root")).alias("node"), F.col("least").alias("root"))
