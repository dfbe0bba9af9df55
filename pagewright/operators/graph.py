"""Breadth-first reachability over per-site edge tables.

Each round joins the current frontier to the edge table and removes nodes
already reached, so the work per round is proportional to the frontier and
the number of rounds to the greatest depth. Each new frontier and the
reached set are checkpointed to the shared checkpoint folder, so lineage
stays short however many rounds a graph needs and a lost executor only
recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright.session import checkpoint_dir


def bfs_depths(nodes: DataFrame, edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Least number of edges from a start node, NULL when unreachable.

    nodes: (site_id, node); edges: (site_id, src, dst); starts: (site_id, node),
    each a node of `nodes`. Returns nodes with a `depth` int column.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    # The inputs are computed once; every round reads them back.
    edges = edges.select("site_id", "src", "dst").distinct().checkpoint(eager=True)
    nodes = nodes.select("site_id", "node").distinct().checkpoint(eager=True)
    frontier = starts.select("site_id", "node").distinct().checkpoint(eager=True)
    reached = frontier.withColumn("depth", F.lit(0))
    depth = 0
    while True:
        depth += 1
        step = (
            frontier.join(edges.withColumnRenamed("src", "node"), ["site_id", "node"], "inner")
            .select("site_id", F.col("dst").alias("node"))
            .distinct()
            .join(reached.select("site_id", "node"), ["site_id", "node"], "left_anti")
            .checkpoint(eager=True)
        )
        if step.isEmpty():
            break
        reached = reached.unionByName(step.withColumn("depth", F.lit(depth)))
        if depth % 4 == 0:
            reached = reached.checkpoint(eager=True)
        frontier = step
    return nodes.join(reached, ["site_id", "node"], "left").withColumn("depth", F.col("depth").cast("int"))
