"""Numbers sent as text, and money sent in tenths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number written out in full: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent. Anything else ('', 'n/a', '-', 'NaN',
# 'Infinity', '1d', padded text) is not a number.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The feed's numeric-text columns.
NUMERIC_TEXT_COLUMNS = (
    "selected_by_percent", "form", "points_per_game", "value_form", "value_season",
    "ep_this", "ep_next", "influence", "creativity", "threat", "ict_index",
    "expected_goals", "expected_assists", "expected_goal_involvements",
    "expected_goals_conceded", "expected_goals_per_90", "expected_assists_per_90",
    "expected_goal_involvements_per_90", "expected_goals_conceded_per_90", "saves_per_90",
    "starts_per_90", "clean_sheets_per_90", "defensive_contribution_per_90",
)


def is_decimal_text(col: Column | str) -> Column:
    """True when the text is a finite decimal number, false for other text, null for null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(DECIMAL_TEXT)


def parse_decimal(col: Column | str) -> Column:
    """Text to double; what is no decimal number, or too large for a double, becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    number = c.try_cast("double")
    return F.when(is_decimal_text(c) & (F.abs(number) < float("inf")), number)


def tenths(col: Column | str, divisor: float = 10.0) -> Column:
    """Money sent in tenths of a million, as millions."""
    c = F.col(col) if isinstance(col, str) else col
    return c / F.lit(divisor)


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator when both are above zero, else null."""
    return F.when((numerator > 0) & (denominator > 0), numerator / denominator)
