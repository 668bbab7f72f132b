"""Stationary scores on a weighted directed graph, by power iteration on DataFrames.

Each iteration is one join of the edge list with the current scores and one aggregate by node; the
mass of nodes without outgoing edges is spread evenly through a scalar subquery. The edges are
kept partitioned and sorted by the node they leave, so only scores move, and no table passes
through the driver. Scores are checkpointed to the cluster's checkpoint folder after every
iteration, so the plan never grows with the number of iterations and a lost executor costs one
iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGES_PER_TASK = 1_000_000


def stationary_scores(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8,
                      max_iterations: int = 500) -> DataFrame:
    """Scores r over the nodes of ``edges`` (src, dst, weight) that sum to 1 and satisfy

    r(v) = (1 - d)/N + d * (sum_u r(u) w(u, v) / W(u) + D/N)

    with W(u) the outgoing weight of u and D the summed score of nodes without outgoing edges.
    Iterates until the summed absolute change falls below ``tolerance``, and fails if that takes
    more than ``max_iterations``.
    """
    # Read several times below, however it was made.
    edges = edges.select("src", "dst", "weight").checkpoint()
    tasks = max(edges.sparkSession.sparkContext.defaultParallelism, edges.count() // EDGES_PER_TASK + 1)
    nodes = (edges.select(F.col("src").alias("id"), F.col("weight").alias("_w"))
             .unionByName(edges.select(F.col("dst").alias("id"), F.lit(None).cast("double").alias("_w")))
             .groupBy("id").agg(F.sum("_w").alias("_w")).checkpoint())
    n = max(1, nodes.count())
    share = (edges.join(nodes.hint("merge"), F.col("src") == F.col("id"))
             .select("src", "dst", (F.col("weight") / F.col("_w")).alias("_p"))
             .repartition(tasks, "src").sortWithinPartitions("src").persist())
    scores = nodes.where("id IS NOT NULL").select(
        "id", F.lit(1.0 / n).alias("score"), F.col("_w").isNull().alias("sink")).checkpoint()
    try:
        for _ in range(max_iterations):
            flow = share.join(scores.hint("merge"), F.col("src") == F.col("id")).select(
                F.col("dst").alias("id"), (F.col("_p") * F.col("score")).alias("_in"))
            dangling = scores.where("sink").select(F.coalesce(F.sum("score"), F.lit(0.0))).scalar()
            new = (flow.unionByName(scores.select("id", F.col("score").alias("_old"), "sink"), allowMissingColumns=True)
                   .groupBy("id").agg(F.sum("_in").alias("_in"), F.max("_old").alias("_old"), F.max("sink").alias("sink"))
                   .where("_old IS NOT NULL")
                   .select("id", (F.lit((1 - damping) / n)
                                  + F.lit(damping) * (F.coalesce(F.col("_in"), F.lit(0.0)) + dangling / n))
                           .alias("score"), "sink", "_old")
                   .checkpoint())
            change = new.select(F.sum(F.abs(F.col("score") - F.col("_old")))).collect()[0][0]
            scores = new.select("id", "score", "sink")
            if change is None or change < tolerance:
                return scores.select("id", "score")
    finally:
        share.unpersist()
    raise RuntimeError(f"scores still change by {change} after {max_iterations} iterations")
