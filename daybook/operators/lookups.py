"""Same-day dimension lookups.

Each day's payload carries its own team and position lists, so a lookup always joins on the
day as well as the id. A list may name an id twice; the later entry (higher ``seq``) wins, so a
lookup never adds rows. Dimensions are not broadcast by hint: their size grows with the data,
so the planner's own size estimate (and adaptive execution at runtime) decides.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from daybook.operators.runs import latest_per_key


def unique_dimension(dim: DataFrame, keys: Sequence[str], cols: Sequence[str],
                     order: str = "seq") -> DataFrame:
    """One row per key with ``cols`` from its greatest-``order`` entry."""
    return latest_per_key(dim.select(*keys, order, *cols), keys, [order], cols)


def lookup(df: DataFrame, dim: DataFrame, on: Mapping[str, str], cols: Mapping[str, str],
           order: str = "seq") -> DataFrame:
    """Left-join ``cols`` of ``dim`` onto ``df``.

    ``on`` maps df columns to dim columns; ``cols`` maps dim columns to output names. A miss
    gives nulls and no row is added or lost.
    """
    dim_keys = list(on.values())
    unique = unique_dimension(dim, dim_keys, list(cols), order)
    renamed = unique.select(*[unique[d].alias(f"_k{i}") for i, d in enumerate(dim_keys)],
                            *[unique[c].alias(out) for c, out in cols.items()])
    cond = [df[left] == renamed[f"_k{i}"] for i, left in enumerate(on)]
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[f"_k{i}" for i in range(len(dim_keys))])


def attach_by_day(df: DataFrame, daily: DataFrame, date_col: str = "snapshot_date",
                  cols: Sequence[str] = ()) -> DataFrame:
    """Left-join a one-row-per-day summary; the summary is bounded by the calendar."""
    from pyspark.sql import functions as F

    return df.join(F.broadcast(daily.select(date_col, *cols)), date_col, "left")
