"""Reporting views over the silver tables.

"Latest" is table-wide: a player absent on the newest day appears in none of the latest-day
views. The roster is a hand-typed list of a manager's fifteen players; it is the only side
broadcast by hint, because its size is fixed by the game's squad rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.runs import latest_per_key, newest_rows
from daybook.plans.silver import SILVER_COLUMNS, SILVER_MANAGER_TRANSFERS_SQL, SILVER_PLAYER_DAILY_SQL

MOVER_COLUMNS = ("snapshot_date", "web_name", "team_short", "position", "price_m", "ownership_pct",
                 "ownership_chg_1d", "ownership_chg_3d", "ownership_chg_7d", "net_transfers_event",
                 "form", "xgi_per_90", "status")

VALUE_COLUMNS = ("web_name", "team_short", "position", "price_m", "ownership_pct", "total_points",
                 "points_per_million", "xgi_per_90", "minutes")

TRANSFER_LOG_COLUMNS = ("entry_id", "gameweek", "sold", "bought", "price_out", "price_in",
                        "transferred_at")


# Newest gameweek first. A season has few gameweeks, so the free order within a gameweek is
# filled with further keys: they give the range partitioner enough distinct values to spread
# one gameweek's rows over many tasks.
def _log_order() -> list[F.Column]:
    return [F.col("gameweek").desc_nulls_last(), F.col("entry_id"), F.col("transferred_at"),
            F.col("sold"), F.col("bought")]


def transfer_pressure(net: F.Column, ownership_pct: F.Column, scale: int = 100_000) -> F.Column:
    """Net transfers relative to the number of owners; null unless ownership is above zero."""
    return F.when(ownership_pct > 0, net / (ownership_pct * F.lit(scale)))


def gold_movers(silver: DataFrame, roster: DataFrame, min_minutes: int = 1,
                days: DataFrame | None = None) -> DataFrame:
    """Latest-day players outside the squad who have played, with their transfer pressure.

    Names compare exactly, so every namesake of a squad name is excluded; a null name is kept.
    ``days`` optionally names a cheaper source of the same days (see ``newest_rows``).
    """
    latest = newest_rows(silver, "snapshot_date", days).where(F.col("minutes") >= min_minutes)
    names = F.broadcast(roster.select("web_name"))
    outside = latest.join(names, "web_name", "left_anti")
    return outside.select(
        *MOVER_COLUMNS,
        transfer_pressure(F.col("net_transfers_event"), F.col("ownership_pct")).alias("transfer_pressure"),
    )


def gold_squad_latest(silver: DataFrame, roster: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """The squad's latest-day rows with their role first; unmatched roster names give no row."""
    latest = newest_rows(silver, "snapshot_date", days)
    squad = F.broadcast(roster.select(F.col("web_name").alias("_name"), "role"))
    joined = latest.join(squad, latest["web_name"] == squad["_name"], "inner")
    return joined.select("role", *SILVER_COLUMNS)


def gold_value_vs_ownership(silver: DataFrame, min_minutes: int = 180,
                            days: DataFrame | None = None) -> DataFrame:
    """Latest-day value and ownership for players with at least ``min_minutes``; no ranking."""
    latest = newest_rows(silver, "snapshot_date", days)
    return latest.where(F.col("minutes") >= min_minutes).select(*VALUE_COLUMNS)


def name_pairs(player_feed: DataFrame) -> DataFrame:
    """Every distinct (id, web_name) seen in the feed, with the first and last day seen."""
    return (player_feed.groupBy("id", "web_name")
            .agg(F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen")))


def _names_by_id(pairs: DataFrame) -> DataFrame:
    """One row per id holding all its names; joins against it are many-to-one."""
    return pairs.groupBy("id").agg(F.collect_set("web_name").alias("names"))


def gold_transfer_log(silver_transfers: DataFrame, player_feed: DataFrame) -> DataFrame:
    """Transfers with every name seen for the sold and bought ids; repeats are kept.

    A transfer seen on k days appears k times and a renamed player multiplies rows again; an
    unknown id gives one row with a null name. Newest gameweek first.
    """
    names = _names_by_id(player_feed.select("id", "web_name").distinct())
    sold = names.select(F.col("id").alias("_out_id"), F.col("names").alias("_sold"))
    bought = names.select(F.col("id").alias("_in_id"), F.col("names").alias("_bought"))
    df = (silver_transfers
          .join(sold, silver_transfers["player_out_id"] == sold["_out_id"], "left")
          .join(bought, silver_transfers["player_in_id"] == bought["_in_id"], "left"))
    df = (df.withColumn("sold", F.explode_outer("_sold"))
            .withColumn("bought", F.explode_outer("_bought")))
    return df.select(*TRANSFER_LOG_COLUMNS).orderBy(*_log_order())


def current_names(player_feed: DataFrame) -> DataFrame:
    """Each player id's display name on its newest day (latest run of that day, and its last
    listing when the input carries ``_pos``)."""
    order = ["snapshot_date", "snapshot_ts"] + (["_pos"] if "_pos" in player_feed.columns else [])
    return latest_per_key(player_feed.select("id", *order, "web_name"), ["id"], order, ["web_name"])


def newest_log_rows(silver_transfers: DataFrame) -> DataFrame:
    """Per manager, only the rows of that manager's newest log."""
    newest = silver_transfers.groupBy("entry_id").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    return silver_transfers.join(newest, ["entry_id", "snapshot_ts"], "left_semi")


def gold_transfer_log_deduped(silver_transfers: DataFrame, player_feed: DataFrame) -> DataFrame:
    """One row per transfer of each manager's newest log, with one current name per player."""
    log = newest_log_rows(silver_transfers)
    names = current_names(player_feed)
    sold = names.select(F.col("id").alias("_out_id"), F.col("web_name").alias("sold"))
    bought = names.select(F.col("id").alias("_in_id"), F.col("web_name").alias("bought"))
    df = (log.join(sold, log["player_out_id"] == sold["_out_id"], "left")
             .join(bought, log["player_in_id"] == bought["_in_id"], "left"))
    return df.select(*TRANSFER_LOG_COLUMNS).orderBy(*_log_order())


def roster(spark, rows: list[tuple[str, str]]) -> DataFrame:
    """A squad table (web_name, role) from hand-typed rows, such as 11 'XI' and 4 'Bench'."""
    return spark.createDataFrame(rows, "web_name string, role string")


def known_names(player_feed: DataFrame) -> DataFrame:
    """Every display name seen on any day, sorted, for fixing squad spellings by hand."""
    return player_feed.select("web_name").where(F.col("web_name").isNotNull()).distinct().orderBy("web_name")


def unmatched_squad_names(roster: DataFrame, player_feed: DataFrame) -> DataFrame:
    """Roster rows whose name matches no display name on any day; repeats repeat.

    The feed is semi-joined against the broadcast roster, so only matched roster names (at
    most fifteen) leave the scan; the roster is then anti-joined against those.
    """
    matched = (player_feed.select("web_name")
               .join(F.broadcast(roster.select("web_name").distinct()), "web_name", "left_semi")
               .distinct())
    return roster.join(matched, "web_name", "left_anti").select("web_name", "role")


_SILVER = f"({SILVER_PLAYER_DAILY_SQL})"

GOLD_MOVERS_SQL = f"""
SELECT snapshot_date, web_name, team_short, position, price_m, ownership_pct, ownership_chg_1d,
       ownership_chg_3d, ownership_chg_7d, net_transfers_event, form, xgi_per_90, status,
       CASE WHEN ownership_pct > 0 THEN net_transfers_event / (ownership_pct * 100000) END AS transfer_pressure
FROM {_SILVER} s
WHERE snapshot_date = (SELECT max(snapshot_date) FROM player_feed)
  AND minutes > 0
  AND NOT EXISTS (SELECT 1 FROM squad_roster r WHERE r.web_name = s.web_name)
"""

REGULAR_MOVERS_SQL = GOLD_MOVERS_SQL.replace("minutes > 0", "minutes >= 900")

GOLD_SQUAD_LATEST_SQL = f"""
SELECT r.role, s.* FROM {_SILVER} s JOIN squad_roster r ON r.web_name = s.web_name
WHERE s.snapshot_date = (SELECT max(snapshot_date) FROM player_feed)
"""

GOLD_VALUE_VS_OWNERSHIP_SQL = f"""
SELECT web_name, team_short, position, price_m, ownership_pct, total_points, points_per_million,
       xgi_per_90, minutes
FROM {_SILVER} s
WHERE snapshot_date = (SELECT max(snapshot_date) FROM player_feed) AND minutes >= 180
"""

NAME_DIMENSION_SQL = """
SELECT id, web_name, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
FROM player_feed GROUP BY id, web_name
"""

GOLD_TRANSFER_LOG_SQL = f"""
WITH n AS (SELECT DISTINCT id, web_name FROM player_feed)
SELECT t.entry_id, t.gameweek, so.web_name AS sold, bo.web_name AS bought, t.price_out, t.price_in,
       t.transferred_at
FROM ({SILVER_MANAGER_TRANSFERS_SQL}) t
LEFT JOIN n so ON so.id = t.player_out_id
LEFT JOIN n bo ON bo.id = t.player_in_id
"""

GOLD_TRANSFER_LOG_DEDUPED_SQL = f"""
WITH t AS (
  SELECT * FROM ({SILVER_MANAGER_TRANSFERS_SQL})
  QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY entry_id)
), n AS (
  SELECT id, arg_max(web_name, (snapshot_date, snapshot_ts)) AS web_name FROM player_feed GROUP BY id
)
SELECT t.entry_id, t.gameweek, so.web_name AS sold, bo.web_name AS bought, t.price_out, t.price_in,
       t.transferred_at
FROM t LEFT JOIN n so ON so.id = t.player_out_id LEFT JOIN n bo ON bo.id = t.player_in_id
"""

UNMATCHED_SQUAD_NAMES_SQL = """
SELECT web_name, role FROM squad_roster r
WHERE NOT EXISTS (SELECT 1 FROM player_feed p WHERE p.web_name = r.web_name)
"""
