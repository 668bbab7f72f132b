"""Season reviews: transfer payoff, rivals, best elevens, and how well transfer pressure foretells prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.numeric import parse_decimal, tenths
from daybook.operators.ranking import before_in_order, previous_in_order
from daybook.operators.runs import latest_per_key, newest_rows
from daybook.plans.analytics import PLAYER_GAMEWEEK_POINTS_SQL
from daybook.plans.managers import GW_HISTORY_FINAL_MERGE_SQL, TRANSFER_KEY
from daybook.plans.normalize import MANAGER_PICKS_CURRENT_SQL
from daybook.plans.silver import SILVER_PLAYER_DAILY_SQL, iso_instant

ELEVEN = 11


# Transfers

def transfer_payoff(transfers: DataFrame, picks: DataFrame, gw_points: DataFrame) -> DataFrame:
    """Per distinct transfer, the points of the bought and of the sold player while it lasted.

    A transfer lasts until the manager sells the bought player again, a free hit's for one
    gameweek. Transfers without a readable time are left out.
    """
    chips = (picks.where("active_chip = 'freehit'").select("entry_id", "event").distinct()
             .withColumn("free_hit", F.lit(True)))
    moves = (transfers.select(*TRANSFER_KEY).distinct()
             .withColumn("at", F.unix_micros(iso_instant(F.col("time")))).where("at IS NOT NULL")
             .join(chips, ["entry_id", "event"], "left"))
    # Each transfer once as a purchase, and once as a sale that can end an earlier purchase.
    bought = moves.select("*", F.col("element_in").alias("player"), F.lit(None).cast("struct<at:bigint,event:bigint>").alias("sale"))
    sold = moves.where("free_hit IS NULL").select("*", F.col("element_out").alias("player"), F.struct("at", "event").alias("sale"))
    # Latest first, so that the sales after a purchase are those already passed.
    later = Window.partitionBy("entry_id", "player").orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    held = bought.unionByName(sold).withColumn("next", F.min("sale").over(later)).where("sale IS NULL")
    held = held.withColumn("held_until", F.when(F.col("free_hit"), F.col("event") + 1).otherwise(F.col("next.event")))

    # A player's season: one entry per gameweek.
    seasons = gw_points.where("points IS NOT NULL").groupBy("player_id").agg(
        F.collect_list(F.struct("gameweek", "points")).alias("weeks"))

    def points(weeks: Column) -> Column:
        lasted = F.filter(weeks, lambda w: (w["gameweek"] >= F.col("event"))
                          & (F.col("held_until").isNull() | (w["gameweek"] < F.col("held_until"))))
        return F.coalesce(F.aggregate(lasted, F.lit(0).cast("bigint"), lambda total, w: total + w["points"]), F.lit(0))

    for side in ("in", "out"):
        season = seasons.select(F.col("player_id").alias(f"_{side}"), F.col("weeks").alias(f"weeks_{side}"))
        held = held.join(season, F.col(f"element_{side}") == F.col(f"_{side}"), "left")
    return held.select(*TRANSFER_KEY, "held_until", points(F.col("weeks_in")).alias("points_in"),
                       points(F.col("weeks_out")).alias("points_out")).withColumn("gain", F.expr("points_in - points_out"))


# Managers

def rival_differentials(final: DataFrame, picks_current: DataFrame) -> DataFrame:
    """Per manager of the newest gameweek, the one directly above and the players only one owns."""
    standing = newest_rows(final.select("entry_id", "event", "total_points"), "event").where("total_points IS NOT NULL")
    ranked = previous_in_order(standing, [F.col("total_points").desc(), F.col("entry_id").asc()],
                               F.struct("entry_id", "total_points"), "above").where("above IS NOT NULL")
    owned = picks_current.groupBy("entry_id", "event", "snapshot_date").agg(F.collect_set("element").alias("squad"))
    squads = latest_per_key(owned, ["entry_id", "event"], ["snapshot_date"], ["squad"])
    own = squads.withColumnRenamed("squad", "own")
    rival = squads.select(F.col("entry_id").alias("_rival"), F.col("event").alias("_event"), F.col("squad").alias("rival"))
    both = (ranked.join(own, ["entry_id", "event"], "left")
            .join(rival, (F.col("above.entry_id") == F.col("_rival")) & (F.col("event") == F.col("_event")), "left"))
    mine, theirs = (F.coalesce(name, F.array().cast("array<bigint>")) for name in ("own", "rival"))
    return both.select("entry_id", "event", F.col("above.entry_id").alias("rival_id"),
                       (F.col("above.total_points") - F.col("total_points")).alias("points_gap"),
                       F.array_sort(F.array_except(mine, theirs)).alias("own_only"),
                       F.array_sort(F.array_except(theirs, mine)).alias("rival_only"))


# Players

def player_state_at_deadline(player_feed: DataFrame, gameweek_feed: DataFrame) -> DataFrame:
    """Every player as listed in the last run before each gameweek's deadline, as last announced.

    ``player_feed`` carries ``_pos``; of a player listed twice the last listing counts.
    """
    runs = player_feed.select(F.col("snapshot_ts").alias("as_of_ts")).distinct()
    deadlines = latest_per_key(newest_rows(gameweek_feed, "snapshot_ts"), ["id"], ["seq"], ["deadline_time"])
    # A season's gameweeks and one row per run: both are calendar-sized.
    chosen = (deadlines.where(F.col("deadline_time") <= player_feed.select(F.max("snapshot_ts")).scalar())
              .join(F.broadcast(runs), F.col("as_of_ts") <= F.col("deadline_time"))
              .groupBy(F.col("id").alias("gameweek"), "deadline_time").agg(F.max("as_of_ts").alias("as_of_ts")))
    known = player_feed.join(F.broadcast(chosen), F.col("snapshot_ts") == F.col("as_of_ts")).select(
        "gameweek", F.col("id").alias("player_id"), "deadline_time", "as_of_ts", "web_name", "status",
        tenths("now_cost").alias("price_m"), parse_decimal("selected_by_percent").alias("ownership_pct"),
        parse_decimal("form").alias("form"), "total_points",
        (F.col("transfers_in_event") - F.col("transfers_out_event")).alias("net_transfers_event"), "_pos")
    return latest_per_key(known, ["gameweek", "player_id"], ["_pos"], known.columns[2:-1])


def transfer_pressure_backtest(silver: DataFrame) -> DataFrame:
    """Price moves to the next snapshot by tenths of transfer pressure, over the whole history.

    Equal pressures share a tenth, so they are counted together before they are put in order.
    """
    by_day = Window.partitionBy("player_id").orderBy("snapshot_date")
    pressure = F.when(F.col("ownership_pct") > 0, F.col("net_transfers_event") / (F.col("ownership_pct") * 100000))
    rows = silver.select(pressure.alias("pressure"), "price_m", F.lead("price_m").over(by_day).alias("next_price"))
    moves = {"player_days": F.lit(True), "rises": F.col("next_price") > F.col("price_m"),
             "falls": F.col("next_price") < F.col("price_m"), "holds": F.col("next_price") == F.col("price_m")}
    values = rows.dropna().groupBy("pressure").agg(*(F.count_if(move).alias(name) for name, move in moves.items()))
    ordered = before_in_order(values, "pressure", "player_days", "smaller", "n")
    return (ordered.groupBy(F.expr("1 + (10 * smaller) div n").alias("tenth"))
            .agg(*(F.sum(name).alias(name) for name in moves),
                 F.min("pressure").alias("min_pressure"), F.max("pressure").alias("max_pressure")))


def best_eleven_by_gameweek(gw_points: DataFrame, position_types: DataFrame) -> DataFrame:
    """Per gameweek, the eleven players with the most points that the position limits allow.

    ``gw_points`` carries each player's ``element_type`` and ``web_name``. Within a position the
    best choice of any size is the top of its ranking (points, then smaller id), so a gameweek
    is settled from at most eleven players per position.
    """
    newest = latest_per_key(newest_rows(position_types, "snapshot_ts"), ["id"], ["seq"], ["squad_min_play", "squad_max_play"])
    # One row per position of the game.
    limits = {row["id"]: (row["squad_min_play"] or 0, ELEVEN if row["squad_max_play"] is None else row["squad_max_play"])
              for row in newest.collect()}
    ranking = Window.partitionBy("gameweek", "element_type").orderBy(F.desc("points"), F.asc("player_id"))
    columns = ["gameweek", "player_id", "web_name", "element_type", "points"]
    top = (gw_points.where("points IS NOT NULL").select(*columns).withColumn("_place", F.row_number().over(ranking))
           .where(F.col("_place") <= ELEVEN).drop("_place"))

    def choose(week):
        chosen = best_eleven([(int(t), int(p), int(i)) for t, p, i in zip(week["element_type"], week["points"], week["player_id"])], limits)
        return week[week["player_id"].isin(chosen)]

    return top.groupBy("gameweek").applyInPandas(choose, top.schema)


def best_eleven(players: list[tuple[int, int, int]], limits: dict[int, tuple[int, int]]) -> list[int]:
    """Ids of the best legal eleven of ``(position, points, id)``; empty if there is none.

    Positions are added one by one; for every number of players so far only the best team is kept.
    """
    teams = {0: (0, 0, [])}                    # players -> points, minus the sum of ids, ids
    for position, (least, most) in limits.items():
        ranked = sorted((-points, player) for kind, points, player in players if kind == position)
        grown: dict[int, tuple] = {}
        for size, (points, ids, team) in teams.items():
            for extra in range(least, min(most, len(ranked), ELEVEN - size) + 1):
                added = ranked[:extra]
                option = (points - sum(p for p, _ in added), ids - sum(i for _, i in added), team + [i for _, i in added])
                if size + extra not in grown or option[:2] > grown[size + extra][:2]:
                    grown[size + extra] = option
        teams = grown
    return teams[ELEVEN][2] if ELEVEN in teams else []


# Reference SQL (DuckDB)

TRANSFER_PAYOFF_SQL = f"""
WITH points AS ({PLAYER_GAMEWEEK_POINTS_SQL}),
moves AS (
  SELECT DISTINCT entry_id, event, element_in, element_out, time,
         coalesce(try_strptime(time, '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(time, '%Y-%m-%dT%H:%M:%SZ')) AS made_at,
         (entry_id, event) IN (SELECT (entry_id, event) FROM squad_picks WHERE active_chip = 'freehit') AS free_hit
  FROM squad_transfers),
held AS (
  SELECT *, CASE WHEN free_hit THEN event + 1 ELSE (
    SELECT s.event FROM moves s WHERE s.entry_id = m.entry_id AND s.element_out = m.element_in AND NOT s.free_hit
      AND s.made_at > m.made_at ORDER BY s.made_at, s.event LIMIT 1) END AS held_until
  FROM moves m WHERE made_at IS NOT NULL),
scored AS (
  SELECT h.*,
    coalesce((SELECT sum(points) FROM points p WHERE p.player_id = h.element_in AND p.gameweek >= h.event
              AND p.gameweek < coalesce(h.held_until, 1000000)), 0)::BIGINT AS points_in,
    coalesce((SELECT sum(points) FROM points p WHERE p.player_id = h.element_out AND p.gameweek >= h.event
              AND p.gameweek < coalesce(h.held_until, 1000000)), 0)::BIGINT AS points_out
  FROM held h)
SELECT entry_id, event, element_in, element_out, time, held_until, points_in, points_out, points_in - points_out AS gain
FROM scored
"""

RIVAL_DIFFERENTIALS_SQL = f"""
WITH history AS ({GW_HISTORY_FINAL_MERGE_SQL}),
standing AS (
  SELECT entry_id, event, total_points, lag(entry_id) OVER w AS rival_id, lag(total_points) OVER w AS rival_points
  FROM history WHERE event = (SELECT max(event) FROM history) AND total_points IS NOT NULL
  WINDOW w AS (ORDER BY total_points DESC, entry_id)),
picks AS (
  SELECT entry_id, event, element FROM ({MANAGER_PICKS_CURRENT_SQL})
  QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY entry_id, event))
SELECT entry_id, event, rival_id, rival_points - total_points AS points_gap,
  coalesce((SELECT list(DISTINCT element ORDER BY element) FROM picks p WHERE p.entry_id = s.entry_id AND p.event = s.event
    AND NOT EXISTS (SELECT 1 FROM picks q WHERE q.entry_id = s.rival_id AND q.event = s.event AND q.element = p.element)), []) AS own_only,
  coalesce((SELECT list(DISTINCT element ORDER BY element) FROM picks p WHERE p.entry_id = s.rival_id AND p.event = s.event
    AND NOT EXISTS (SELECT 1 FROM picks q WHERE q.entry_id = s.entry_id AND q.event = s.event AND q.element = p.element)), []) AS rival_only
FROM standing s WHERE rival_id IS NOT NULL
"""

TRANSFER_PRESSURE_BACKTEST_SQL = f"""
WITH days AS (
  SELECT CASE WHEN ownership_pct > 0 THEN net_transfers_event / (ownership_pct * 100000) END AS pressure, price_m,
         lead(price_m) OVER (PARTITION BY player_id ORDER BY snapshot_date) AS next_price
  FROM ({SILVER_PLAYER_DAILY_SQL})),
kept AS (
  SELECT *, 1 + (10 * (rank() OVER (ORDER BY pressure) - 1)) // count(*) OVER () AS tenth
  FROM days WHERE pressure IS NOT NULL AND price_m IS NOT NULL AND next_price IS NOT NULL)
SELECT tenth, count(*) AS player_days, count(*) FILTER (next_price > price_m) AS rises,
       count(*) FILTER (next_price < price_m) AS falls, count(*) FILTER (next_price = price_m) AS holds,
       min(pressure) AS min_pressure, max(pressure) AS max_pressure
FROM kept GROUP BY tenth
"""
