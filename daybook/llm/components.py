"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """``links(child, parent)`` to ``(node, component)``: the smallest node reachable.

    Every link must have child > parent. Nodes without links are not listed. Each pass first
    points the larger neighbours of every node at its smallest neighbour, then its smaller
    ones; the number of passes grows with the logarithm of the longest path. Groups meet only
    in minima, which combine before the shuffle, and in joins that adaptive execution splits,
    so one huge component is never gathered in a task. Links are cut from their lineage in
    the shared checkpoint folder after each pass.
    """
    links = links.distinct().checkpoint()
    before = _fingerprint(links)
    while before[0]:
        near = (links.select(F.col("child").alias("node"), F.col("parent").alias("other"))
                .unionAll(links.select(F.col("parent").alias("node"), F.col("child").alias("other")))
                .groupBy("node").agg(F.min("other").alias("least")))
        large = (links.join(near, links.parent == near.node)
                 .select("child", F.least("parent", "least").alias("parent")).distinct())
        least = large.groupBy(F.col("child").alias("node")).agg(F.min("parent").alias("least"))
        moved = (large.join(least, large.child == least.node)
                 .where("parent > least").select(F.col("parent").alias("child"), F.col("least").alias("parent")))
        links = (moved.unionAll(least.select(F.col("node").alias("child"), F.col("least").alias("parent")))
                 .distinct().checkpoint())
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("parent").alias("node"), F.col("parent").alias("component"))
    return roots.unionAll(links.select("child", "parent")).distinct()
