"""Keyed merges that keep a table current as new days arrive.

Each merge takes the table so far and a batch of new rows (one day or many) and returns the new
table. The merges are written as grouped aggregates over the union of both, so a merge costs
one shuffle on the key and gives the same table whether days arrive one by one or all at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def upsert_latest(table: DataFrame | None, updates: DataFrame, keys: Sequence[str],
                  order: Sequence[str], first_col: str | None = None,
                  last_col: str | None = None, stamp: str | None = None) -> DataFrame:
    """Keep one row per key: the values of its greatest ``order`` row.

    ``updates`` has the table's value columns plus the ``order`` columns. When ``first_col`` and
    ``last_col`` are given, the table also tracks the least and greatest ``stamp`` per key.
    Applying batches in any order, or a batch twice, gives the same table.
    """
    keys, order = list(keys), list(order)
    values = [c for c in updates.columns if c not in keys and c not in order]
    rows = updates.select(*keys, *order, *values)
    if first_col:
        rows = rows.withColumns({first_col: F.col(stamp), last_col: F.col(stamp)})
    if table is not None:
        rows = table.select(*rows.columns).unionByName(rows)
    ordering = F.struct(*[F.col(o) for o in order])
    picked = [F.max_by(F.struct(*[F.col(c) for c in order + values]), ordering).alias("_r")]
    if first_col:
        picked += [F.min(first_col).alias(first_col), F.max(last_col).alias(last_col)]
    merged = rows.groupBy(*keys).agg(*picked)
    out = [*keys, *[F.col(f"_r.{c}").alias(c) for c in order + values]]
    if first_col:
        out += [first_col, last_col]
    return merged.select(*out)


def merge_distinct(table: DataFrame | None, updates: DataFrame, keys: Sequence[str],
                   latest: Sequence[str], order: str, day: str) -> DataFrame:
    """Keyed table of distinct identities seen in repeated logs.

    New identities are inserted; known ones keep ``latest`` columns from their greatest
    ``order`` row and widen their ``first_seen``/``last_seen`` days. ``seen_days`` counts
    distinct days, so a batch must hold only days the table has not merged yet.
    """
    keys, latest = list(keys), list(latest)
    batch = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in latest], F.col(order).alias("_ord")), F.col(order)).alias("_r"),
        F.min(day).alias("first_seen"), F.max(day).alias("last_seen"),
        F.count_distinct(day).alias("seen_days"))
    batch = batch.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in latest],
                         F.col("_r._ord").alias("_ord"), "first_seen", "last_seen", "seen_days")
    if table is None:
        return batch
    merged = table.select(*batch.columns).unionByName(batch).groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in latest], F.col("_ord")), F.col("_ord")).alias("_r"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum("seen_days").alias("seen_days"))
    return merged.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in latest],
                         F.col("_r._ord").alias("_ord"), "first_seen", "last_seen", "seen_days")


def scd2_versions(rows: DataFrame, key: str, attrs: Sequence[str], day: str = "snapshot_date") -> DataFrame:
    """Versions of each entity: a new version starts on its first row and whenever ``attrs``
    differ from the previous row's (null equal to null). One row per version with
    ``valid_from`` and ``last_seen``."""
    attrs = list(attrs)
    w = Window.partitionBy(key).orderBy(day)
    changed = F.lit(False)
    for a in attrs:
        changed = changed | ~F.col(a).eqNullSafe(F.lag(a).over(w))
    starts = F.lag(F.lit(1)).over(w).isNull() | changed
    flagged = rows.select(key, day, *attrs, starts.cast("int").alias("_start"))
    numbered = flagged.withColumn(
        "_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "_version").agg(
        *[F.min_by(a, day).alias(a) for a in attrs],
        F.min(day).alias("valid_from"), F.max(day).alias("last_seen")).drop("_version")


def close_versions(versions: DataFrame, key: str) -> DataFrame:
    """Set ``valid_to`` to the next version's ``valid_from`` and mark the last one current."""
    w = Window.partitionBy(key).orderBy("valid_from")
    nxt = F.lead("valid_from").over(w)
    return versions.select("*", nxt.alias("valid_to"), nxt.isNull().alias("is_current"))


def merge_scd2(dimension: DataFrame | None, rows: DataFrame, key: str, attrs: Sequence[str],
               day: str = "snapshot_date") -> DataFrame:
    """Merge new days into a type-2 dimension in date order.

    Only each entity's days after its current version's ``last_seen`` are applied, so replaying
    a day leaves the table unchanged. The first new version of an entity continues its current
    version when the attributes are equal; otherwise the current version is closed.
    """
    attrs = list(attrs)
    if dimension is not None:
        current = dimension.where("is_current").select(key, F.col("last_seen").alias("_upto"))
        rows = (rows.join(current, key, "left")
                .where(F.col("_upto").isNull() | (F.col(day) > F.col("_upto"))).drop("_upto"))
        # Restate the current version as a row so the version scan can continue it.
        seed = dimension.where("is_current").select(key, F.col("valid_from").alias(day), *attrs)
        ends = dimension.where("is_current").select(key, F.col("last_seen").alias(day), *attrs)
        rows = rows.select(key, day, *attrs).unionByName(seed).unionByName(ends)
        closed = dimension.where(~F.col("is_current")).select(key, *attrs, "valid_from", "last_seen")
        versions = closed.unionByName(scd2_versions(rows, key, attrs, day))
    else:
        versions = scd2_versions(rows, key, attrs, day)
    return close_versions(versions, key)
