"""Keyed player tables kept current by merging each day's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.merges import merge_scd2, upsert_latest
from daybook.plans.normalize import PLAYER_DAILY_SQL
from daybook.plans.silver import SILVER_PLAYER_DAILY_SQL

SCD2_ATTRS = ("web_name", "team", "element_type", "status")
SCD2_COLUMNS = ("player_id", *SCD2_ATTRS, "valid_from", "valid_to", "last_seen", "is_current")

STATE_VALUES = ("web_name", "team_short", "position", "price_m", "ownership_pct", "total_points", "status")
STATE_COLUMNS = ("player_id", *STATE_VALUES, "first_seen", "last_seen")


def merge_player_dimension(dimension: DataFrame | None, players: DataFrame) -> DataFrame:
    """Merge player rows (one day or many, in date order) into the type-2 player dimension.

    A version is a stretch of a player's rows with unchanged name, team, position and status;
    days without a row neither break nor end a version. Replaying merged days changes nothing.
    """
    rows = players.select(F.col("id").alias("player_id"), "snapshot_date", *SCD2_ATTRS)
    merged = merge_scd2(dimension, rows, "player_id", SCD2_ATTRS)
    return merged.select(*SCD2_COLUMNS)


def upsert_player_state(state: DataFrame | None, silver: DataFrame) -> DataFrame:
    """Upsert silver rows into the one-row-per-player current state; the newest day wins.

    Applying days in any order, or a day twice, gives the same table; players who left keep
    their last state.
    """
    updates = silver.select("player_id", "snapshot_date", *STATE_VALUES)
    if state is not None:
        state = state.withColumn("snapshot_date", F.col("last_seen"))
    merged = upsert_latest(state, updates, ["player_id"], ["snapshot_date"],
                           first_col="first_seen", last_col="last_seen", stamp="snapshot_date")
    return merged.select(*STATE_COLUMNS)


PLAYER_DIMENSION_SCD2_SQL = f"""
WITH p AS (SELECT id AS player_id, snapshot_date, web_name, team, element_type, status FROM ({PLAYER_DAILY_SQL})),
f AS (
  SELECT *, CASE WHEN lag(snapshot_date) OVER w IS NULL
                   OR web_name IS DISTINCT FROM lag(web_name) OVER w OR team IS DISTINCT FROM lag(team) OVER w
                   OR element_type IS DISTINCT FROM lag(element_type) OVER w
                   OR status IS DISTINCT FROM lag(status) OVER w THEN 1 ELSE 0 END AS start
  FROM p WINDOW w AS (PARTITION BY player_id ORDER BY snapshot_date)
),
v AS (SELECT *, sum(start) OVER (PARTITION BY player_id ORDER BY snapshot_date) AS version FROM f),
g AS (
  SELECT player_id, version, arg_min(web_name, snapshot_date) AS web_name, arg_min(team, snapshot_date) AS team,
         arg_min(element_type, snapshot_date) AS element_type, arg_min(status, snapshot_date) AS status,
         min(snapshot_date) AS valid_from, max(snapshot_date) AS last_seen
  FROM v GROUP BY player_id, version
)
SELECT player_id, web_name, team, element_type, status, valid_from,
       lead(valid_from) OVER (PARTITION BY player_id ORDER BY valid_from) AS valid_to, last_seen,
       lead(valid_from) OVER (PARTITION BY player_id ORDER BY valid_from) IS NULL AS is_current
FROM g
"""

CURRENT_PLAYER_STATE_UPSERT_SQL = f"""
SELECT player_id, web_name, team_short, position, price_m, ownership_pct, total_points, status,
       min(snapshot_date) OVER (PARTITION BY player_id) AS first_seen, snapshot_date AS last_seen
FROM ({SILVER_PLAYER_DAILY_SQL})
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY player_id)
"""
