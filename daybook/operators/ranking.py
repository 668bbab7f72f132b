"""Ranking without gathering a group in one task.

A competition rank over a large group (every tracked manager in a gameweek) is computed from
per-value counts: the rank of a value is one plus the number of rows with a better value. The
counts are combined map-side and hold one row per distinct value, so only that small table is
ever sorted; the rows themselves are joined back to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def competition_rank(df: DataFrame, by: Sequence[str], value: str, alias: str = "rank",
                     descending: bool = True) -> DataFrame:
    """Add ``alias``: 1 + rows of the same ``by`` group with a better ``value``; equal values
    share a rank and the next rank skips. Null values rank last, together."""
    by = list(by)
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    before = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(*by, F.col(value).alias("_v"),
                          (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).alias(alias))
    cond = [df[c] == ranks[c] for c in by] + [df[value].eqNullSafe(ranks["_v"])]
    return df.join(ranks, cond, "inner").select(df["*"], ranks[alias])


def _in_parts(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` sorted into ranges, with the number of each row's range; kept, so it stays as it is."""
    return df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()


def previous_in_order(df: DataFrame, order: Sequence[Column], value: Column, alias: str) -> DataFrame:
    """Add ``alias``: ``value`` of the row directly before in the order of the whole table.

    Like ``lag`` over one window without partitions, but no task sorts the whole table: rows are
    sorted within ranges, and the first row of a range looks at the last row of the one before.
    ``order`` must tell all rows apart.
    """
    parts = _in_parts(df.withColumn("_value", value), order)
    within = Window.partitionBy("_part").orderBy(*order)
    rows = parts.withColumns({alias: F.lag("_value").over(within), "_first": F.row_number().over(within) == 1})
    # One row per range from here.
    ends = parts.withColumn("_next", F.lead(F.lit(True)).over(within)).where("_next IS NULL").select(
        F.lead("_part").over(Window.orderBy("_part")).alias("_after"), F.col("_value").alias("_last"))
    joined = rows.join(F.broadcast(ends), F.col("_first") & (F.col("_part") == F.col("_after")), "left")
    return joined.select(*df.columns, F.coalesce(alias, "_last").alias(alias))


def before_in_order(df: DataFrame, value: str, count: str, alias: str, total: str) -> DataFrame:
    """Add ``alias``, the summed ``count`` of all rows with a smaller ``value``, and their ``total``.

    ``value`` must be different in every row. Sums run within ranges of the table and are then
    raised by the sums of the ranges before, so no task sees all rows.
    """
    parts = _in_parts(df, [F.col(value)])
    within = Window.partitionBy("_part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    sums = parts.groupBy(F.col("_part").alias("_range")).agg(F.sum(count).alias("_sum"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"),
                       F.sum("_sum").over(Window.partitionBy(F.lit(0))).alias(total))
    smaller = F.coalesce(F.sum(count).over(within), F.lit(0)) + F.col("_before")
    return (parts.join(F.broadcast(sums), F.col("_part") == F.col("_range"))
            .select(*df.columns, smaller.alias(alias), total))
