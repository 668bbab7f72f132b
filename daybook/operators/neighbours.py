"""Exact k most similar vectors by cosine, without comparing every pair.

Vectors are scaled to unit length and placed in grid cells at several cell sizes. The search
runs in two passes:

1. Each vector is compared with others in the finest cell around it that holds at least
   ``k + 1`` vectors, with a fixed number of them where there are many. The k-th best similarity
   found there is a lower bound on its true k-th best similarity.
2. A vector whose similarity reaches that bound lies within Euclidean distance
   ``r = sqrt(2 - 2 * bound)`` of the query on the unit sphere, so within the box of half-width
   ``r`` around it. The query is compared with the vectors of the cells that box touches, at the
   finest cell size not smaller than ``2r`` (at most two cells per coordinate), and the top k
   are taken with ties broken by id.

Both passes are equi-joins on (cell size, cell) whose rows carry their vectors, so a pair is
judged where it arises and only pairs that can still qualify are ever stored; the result is exact. The finest cells shrink as vectors are added. Of equal vectors
only the ``k + 1`` with the smallest ids can be anyone's neighbours, so a crowd of equal vectors
is not compared with itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MARGIN = 1e-9
_FIRST_COMPARED = 64         # vectors of one cell that the first pass looks at


def cell_sizes(vectors: int) -> list[float]:
    """Widths of the cells, finest first: 1/32 for some thousand vectors, less for more."""
    finest = min(20, max(5, ceil(log2(max(vectors, 1)) / 2)))
    return [*(2.0 ** -level for level in range(finest, 0, -1)), 2.0]


def _cell(us: Sequence[Column], size: float) -> Column:
    return F.array(*[F.floor(u / F.lit(size)).cast("int") for u in us])


def top_k_cosine(vectors: DataFrame, key: str, cols: Sequence[str], k: int = 5) -> DataFrame:
    """For each row of ``vectors``, its ``k`` most similar other rows by cosine of ``cols``.

    Rows with an all-zero vector are left out (their cosine is undefined). Returns
    (``key``, neighbour_rank, neighbour_id, similarity), ordered within a key by similarity
    descending then neighbour id ascending.
    """
    dims = len(cols)
    pts = vectors.select(F.col(key).alias("id"), *[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(cols)])
    pts = pts.withColumn("_n", F.sqrt(sum((F.col(f"v{i}") ** 2 for i in range(dims)), F.lit(0.0))))
    pts = pts.where(F.col("_n") > 0)
    # Similarities are computed from the raw values exactly as defined: dot / (|a| |b|).
    pts = pts.select("id", "_n", *[F.col(f"v{i}") for i in range(dims)],
                     *[(F.col(f"v{i}") / F.col("_n")).alias(f"u{i}") for i in range(dims)]).checkpoint()
    us = [F.col(f"u{i}") for i in range(dims)]
    count, *ends = pts.agg(F.count(F.lit(1)), *[f(u) for f in (F.min, F.max) for u in us]).first()
    if not count:
        ends = [0.0] * 2 * dims
    sizes = cell_sizes(count)

    vector = ["_n", *[f"v{i}" for i in range(dims)]]

    def in_cells(rows: DataFrame) -> DataFrame:
        return rows.select("id", *vector, F.inline(F.array(*[
            F.struct(F.lit(lv).alias("level"), _cell(us, size).alias("cell")) for lv, size in enumerate(sizes)])))

    equal = Window.partitionBy(*vector[1:]).orderBy("id")
    placed = in_cells(pts.withColumn("_e", F.row_number().over(equal)).where(F.col("_e") <= k + 1))
    counts = placed.groupBy("level", "cell").agg(F.count(F.lit(1)).alias("_m"))
    # Pass 1: the finest cell holding k others.
    home = (in_cells(pts).join(counts, ["level", "cell"]).where(F.col("_m") >= k + 1)
            .groupBy("id").agg(F.min(F.struct("level", "cell", *vector)).alias("_h")).select("id", "_h.*"))
    members = Window.partitionBy("level", "cell").orderBy("id")
    some = placed.withColumn("_c", F.row_number().over(members)).where(F.col("_c") <= max(_FIRST_COMPARED, k + 1)).drop("_c")
    best_first = Window.partitionBy("q_id").orderBy(F.col("similarity").desc(), F.col("c_id").asc())
    bound = (_pairs(home, some, dims).withColumn("_r", F.row_number().over(best_first)).where(F.col("_r") <= k)
             .groupBy("q_id").agg(F.count(F.lit(1)).alias("_found"), F.min("similarity").alias("_kth")))
    bounds = pts.join(bound.withColumnRenamed("q_id", "id"), "id", "left").select(
        "id", *vector, *us, F.when(F.col("_found") >= k, F.col("_kth")).otherwise(F.lit(-1.0)).alias("_bound"))
    # Pass 2: every cell the bound's box touches, at a cell size of at least the box's width,
    # so the box meets at most two cells per coordinate.
    radius = F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * F.col("_bound"))) + _MARGIN
    level = F.lit(len(sizes) - 1)
    for lv in reversed(range(len(sizes) - 1)):
        level = F.when(2 * radius <= sizes[lv], F.lit(lv)).otherwise(level)
    size = F.element_at(F.array(*[F.lit(s) for s in sizes]), level + 1)
    # No cell lies outside the least and greatest coordinates.
    boxes = bounds.select("id", *vector, "_bound", level.alias("level"), *[
        F.sequence(F.floor(F.greatest(F.lit(low), u - radius) / size).cast("int"),
                   F.floor(F.least(F.lit(high), u + radius) / size).cast("int")).alias(f"_b{i}")
        for i, (u, low, high) in enumerate(zip(us, ends[:dims], ends[dims:]))])
    cells = boxes
    for i in range(dims):
        cells = cells.withColumn(f"_b{i}", F.explode(f"_b{i}"))
    cells = cells.select("id", *vector, "_bound", "level", F.array(*[F.col(f"_b{i}") for i in range(dims)]).alias("cell"))
    found = _pairs(cells, placed, dims, "_bound").where(F.col("similarity") >= F.col("_bound") - _MARGIN)
    ranked = found.withColumn("neighbour_rank", F.row_number().over(best_first)).where(F.col("neighbour_rank") <= k)
    return ranked.select(F.col("q_id").alias(key), F.col("neighbour_rank").cast("bigint"),
                         F.col("c_id").alias("neighbour_id"), "similarity")


def _pairs(queries: DataFrame, placed: DataFrame, dims: int, *also: str) -> DataFrame:
    """Similarities of each query and the others in the cells it names; a query names a cell once."""
    q, c = queries.alias("q"), placed.alias("c")
    pairs = c.join(q, (F.col("q.level") == F.col("c.level")) & (F.col("q.cell") == F.col("c.cell"))
                   & (F.col("q.id") != F.col("c.id")))
    dot = sum((F.col(f"q.v{i}") * F.col(f"c.v{i}") for i in range(dims)), F.lit(0.0))
    return pairs.select(F.col("q.id").alias("q_id"), F.col("c.id").alias("c_id"), *[f"q.{name}" for name in also],
                        (dot / (F.col("q._n") * F.col("c._n"))).alias("similarity"))
