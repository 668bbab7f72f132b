"""Silver tables: typed, renamed and trended history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.numeric import guarded_ratio, tenths
from daybook.operators.trends import change, change_since_first, entity_window, previous
from daybook.plans.normalize import MANAGER_TRANSFERS_DAILY_SQL, PLAYER_DAILY_SQL

# The 25 base columns of the silver player table, with their player-table sources.
SILVER_BASE = (
    ("snapshot_date", "snapshot_date"), ("player_id", "id"), ("web_name", "web_name"),
    ("team_short", "team_short"), ("team_name", "team_name"), ("position", "position"),
    ("price_m", "price_m"), ("ownership_pct", "selected_by_percent"),
    ("net_transfers_event", "net_transfers_event"), ("transfers_in_event", "transfers_in_event"),
    ("transfers_out_event", "transfers_out_event"), ("total_points", "total_points"),
    ("event_points", "event_points"), ("form", "form"), ("minutes", "minutes"),
    ("starts", "starts"), ("xgi_per_90", "expected_goal_involvements_per_90"),
    ("expected_goals", "expected_goals"), ("expected_assists", "expected_assists"),
    ("status", "status"), ("news", "news"),
    ("chance_of_playing_next_round", "chance_of_playing_next_round"),
    ("penalties_order", "penalties_order"),
    ("corners_and_indirect_freekicks_order", "corners_and_indirect_freekicks_order"),
    ("direct_freekicks_order", "direct_freekicks_order"),
)

SILVER_TRENDS = ("ownership_pct_prev", "ownership_chg_1d", "ownership_chg_3d", "ownership_chg_7d",
                 "price_chg_1d", "price_chg_since_start", "points_per_million")

SILVER_COLUMNS = tuple(name for name, _ in SILVER_BASE) + SILVER_TRENDS


def silver_base(players: DataFrame) -> DataFrame:
    return players.select(*[F.col(src).alias(name) for name, src in SILVER_BASE])


def with_player_trends(base: DataFrame) -> DataFrame:
    """Add the trend columns over each player's rows ordered by day.

    Changes count rows, not calendar days, so after a missed snapshot they reach further back.
    All window expressions share one specification and plan as one window operator.
    """
    w = entity_window("player_id")
    return base.select(
        *base.columns,
        previous("ownership_pct", w).alias("ownership_pct_prev"),
        change("ownership_pct", w, 1).alias("ownership_chg_1d"),
        change("ownership_pct", w, 3).alias("ownership_chg_3d"),
        change("ownership_pct", w, 7).alias("ownership_chg_7d"),
        change("price_m", w, 1).alias("price_chg_1d"),
        change_since_first("price_m", w).alias("price_chg_since_start"),
        guarded_ratio(F.col("total_points"), F.col("price_m")).alias("points_per_million"),
    )


def silver_player_daily(players: DataFrame) -> DataFrame:
    """25 base columns and 7 trend columns per player per day; row count equals the input's."""
    return with_player_trends(silver_base(players))


SILVER_TRANSFER_COLUMNS = ("entry_id", "gameweek", "player_in_id", "player_out_id", "price_in",
                           "price_out", "transferred_at", "snapshot_ts")


def iso_instant(text) -> F.Column:
    """ISO-8601 UTC text (with or without fractional seconds) as a timestamp; other text is null."""
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")),
    )


def silver_manager_transfers(transfers_daily: DataFrame) -> DataFrame:
    """The transfer log typed and renamed; one row per input row, repeats kept."""
    return transfers_daily.select(
        "entry_id",
        F.col("event").alias("gameweek"),
        F.col("element_in").alias("player_in_id"),
        F.col("element_out").alias("player_out_id"),
        tenths("element_in_cost").alias("price_in"),
        tenths("element_out_cost").alias("price_out"),
        iso_instant(F.col("time")).alias("transferred_at"),
        "snapshot_ts",
    )


SILVER_PLAYER_DAILY_SQL = f"""
WITH pd AS ({PLAYER_DAILY_SQL}),
b AS (
  SELECT snapshot_date, id AS player_id, web_name, team_short, team_name, position, price_m,
         selected_by_percent AS ownership_pct, net_transfers_event, transfers_in_event,
         transfers_out_event, total_points, event_points, form, minutes, starts,
         expected_goal_involvements_per_90 AS xgi_per_90, expected_goals, expected_assists,
         status, news, chance_of_playing_next_round, penalties_order,
         corners_and_indirect_freekicks_order, direct_freekicks_order
  FROM pd
)
SELECT *,
  lag(ownership_pct) OVER w AS ownership_pct_prev,
  ownership_pct - lag(ownership_pct, 1) OVER w AS ownership_chg_1d,
  ownership_pct - lag(ownership_pct, 3) OVER w AS ownership_chg_3d,
  ownership_pct - lag(ownership_pct, 7) OVER w AS ownership_chg_7d,
  price_m - lag(price_m, 1) OVER w AS price_chg_1d,
  price_m - first_value(price_m) OVER w AS price_chg_since_start,
  CASE WHEN total_points > 0 AND price_m > 0 THEN total_points / price_m END AS points_per_million
FROM b
WINDOW w AS (PARTITION BY player_id ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SILVER_MANAGER_TRANSFERS_SQL = f"""
SELECT entry_id, event AS gameweek, element_in AS player_in_id, element_out AS player_out_id,
       element_in_cost / 10.0 AS price_in, element_out_cost / 10.0 AS price_out,
       coalesce(try_strptime(time, '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(time, '%Y-%m-%dT%H:%M:%SZ'))::TIMESTAMPTZ AS transferred_at,
       snapshot_ts
FROM ({MANAGER_TRANSFERS_DAILY_SQL})
"""


def _first_price():
    """The price of each player's first row, also where only a context of it is left."""
    by_day = Window.partitionBy("player_id").orderBy("snapshot_date")
    return F.first(F.coalesce("first", F.struct("price_m"))).over(by_day)


def _for_context(rows: DataFrame) -> DataFrame:
    return rows.withColumn("first", F.lit(None).cast("struct<price_m:double>"))


def trend_context(silver: DataFrame, context: DataFrame | None = None, rows_kept: int = 7) -> DataFrame:
    """What the trends of later days need of a silver table: each player's last ``rows_kept``
    rows (the furthest any change reaches back) and the price of its first one.

    ``silver`` may hold only the days added since ``context``, the result for the days before.
    """
    rows = _for_context(silver.select(*[name for name, _ in SILVER_BASE]))
    if context is not None:
        rows = context.unionByName(rows)
    newest = Window.partitionBy("player_id").orderBy(F.col("snapshot_date").desc())
    return (rows.withColumns({"first": _first_price(), "_k": F.row_number().over(newest)})
            .where(F.col("_k") <= rows_kept).drop("_k"))


def extend_silver(context: DataFrame, new_players: DataFrame) -> DataFrame:
    """Silver rows for newly landed days only, exactly as a full rebuild would give them.

    ``context`` is the :func:`trend_context` of all days before those of ``new_players``, so
    the work depends on the number of players and new rows, not on the length of the history.
    """
    new = _for_context(silver_base(new_players)).withColumn("_new", F.lit(True))
    rows = context.withColumn("_new", F.lit(False)).unionByName(new)
    trended = with_player_trends(rows.withColumn("first", _first_price()))
    since_start = F.col("price_m") - F.col("first.price_m")
    return trended.where("_new").withColumn("price_chg_since_start", since_start).select(*SILVER_COLUMNS)
