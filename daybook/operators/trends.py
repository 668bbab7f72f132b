"""Per-entity trends over snapshot rows: lags, changes and changes since the first row.

All trends of one entity share one window specification, so Spark plans them as a single
shuffle on the entity key, one sort and one window operator. An entity holds one row per day,
so a window partition is bounded by the length of the history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def entity_window(key: str | Sequence[str], order: str = "snapshot_date") -> WindowSpec:
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(order)


def previous(col: str, window: WindowSpec, n: int = 1) -> Column:
    """The value ``n`` rows back, null when there is no such row."""
    return F.lag(col, n).over(window)


def change(col: str, window: WindowSpec, n: int = 1) -> Column:
    """Value minus the value ``n`` rows back (rows, not calendar days)."""
    return F.col(col) - F.lag(col, n).over(window)


def change_since_first(col: str, window: WindowSpec) -> Column:
    """Value minus the entity's first value; a null first value is not skipped."""
    framed = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.col(col) - F.first(col, ignorenulls=False).over(framed)


def differs_from_previous(cols: Sequence[str], window: WindowSpec) -> Column:
    """True when any of ``cols`` differs from the previous row, null equal to null.

    False on an entity's first row.
    """
    has_prev = F.lag(F.lit(1)).over(window).isNotNull()
    changed = F.lit(False)
    for c in cols:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(window))
    return has_prev & changed
