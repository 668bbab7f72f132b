"""Choosing which rows of a snapshot history count.

A day may hold several runs (a rerun resends everything later the same day); the day's
greatest ``snapshot_ts`` is its truth. These operators express that choice as a join against a
per-day summary, which holds one row per calendar day and is therefore safe to broadcast: its
size is bounded by the number of days in the history, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_runs(df: DataFrame, date_col: str = "snapshot_date", ts_col: str = "snapshot_ts") -> DataFrame:
    """One row per day: the day and the instant of its latest run (partial, then final max)."""
    return df.groupBy(date_col).agg(F.max(ts_col).alias(ts_col))


def latest_run_per_day(df: DataFrame, date_col: str = "snapshot_date",
                       ts_col: str = "snapshot_ts", runs: DataFrame | None = None) -> DataFrame:
    """Keep only the rows of each day's latest run; earlier runs of a day are replaced."""
    runs = day_runs(df, date_col, ts_col) if runs is None else runs
    return df.join(F.broadcast(runs), [date_col, ts_col], "left_semi")


def newest_rows(df: DataFrame, col: str, days: DataFrame | None = None) -> DataFrame:
    """Rows whose ``col`` equals the table-wide greatest value (an uncorrelated scalar subquery).

    ``days`` may name a cheaper DataFrame holding the same set of values in ``col`` (a landed
    table whose every day survives into ``df``), so the subquery scans one column of it rather
    than recomputing ``df``.
    """
    source = df if days is None else days
    return df.where(F.col(col) == source.select(F.max(col)).scalar())


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Built as ``groupBy(keys).agg(max_by(struct(row), struct(order)))`` rather than a ranking
    window, so each map task combines the copies it holds before the shuffle. That matters for
    logs resent in full every day, where most rows are repeats.
    """
    cols = [c for c in (cols or df.columns) if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordering = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def first_flagged(df: DataFrame, keys: Sequence[str], flag: str, value: str = "id",
                  order: str = "seq", alias: str | None = None) -> DataFrame:
    """Per key, ``value`` of the first row in ``order`` whose ``flag`` is true; keys with none are absent."""
    return (df.where(F.col(flag))
              .groupBy(*keys)
              .agg(F.min_by(value, order).alias(alias or value)))
