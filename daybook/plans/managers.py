"""Analyses of tracked managers: picks, chips, captaincy, transfers and season history.

Picks payloads are reduced to one per manager and gameweek (the newest) before their fifteen
picks are exploded. Transfer logs are resent in full every day, so the distinct transfers are
found first with a map-side-combined aggregate; every transfer analysis starts from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.merges import merge_distinct, upsert_latest
from daybook.operators.ranking import competition_rank
from daybook.operators.runs import first_flagged, latest_per_key, latest_run_per_day
from daybook.plans.analytics import PLAYER_GAMEWEEK_POINTS_SQL
from daybook.plans.normalize import (MANAGER_GW_HISTORY_DAILY_SQL, MANAGER_PICKS_CURRENT_SQL,
                                     MANAGER_TRANSFERS_DAILY_SQL, PLAYER_DAILY_SQL)
from daybook.plans.silver import iso_instant

TRANSFER_KEY = ("entry_id", "event", "element_in", "element_out", "time")


# Picks

def final_pick_payloads(manager_picks: DataFrame, gameweek_feed: DataFrame) -> DataFrame:
    """Per manager and gameweek, the newest payload sent while that gameweek was current.

    Payloads for another gameweek (stale fetches) and empty pick lists never count.
    """
    current = first_flagged(latest_run_per_day(gameweek_feed), ["snapshot_date"], "is_current",
                            alias="event")
    payloads = (latest_run_per_day(manager_picks)
                .join(F.broadcast(current), ["snapshot_date", "event"], "left_semi")
                .where(F.size("picks") > 0))
    return latest_per_key(payloads.select("entry_id", "event", "snapshot_ts", "active_chip", "picks"),
                          ["entry_id", "event"], ["snapshot_ts"], ["snapshot_ts", "active_chip", "picks"])


def final_picks(payloads: DataFrame) -> DataFrame:
    return payloads.select("entry_id", "event", "snapshot_ts", "active_chip", F.inline("picks"))


def tracked_ownership(payloads: DataFrame) -> DataFrame:
    """Per gameweek and player: owners, captains, ownership share and effective ownership."""
    managers = payloads.groupBy("event").agg(F.count(F.lit(1)).alias("managers"))
    picks = final_picks(payloads)
    per = picks.groupBy("event", "element").agg(
        F.count_distinct("entry_id").alias("owners"),
        F.count_distinct(F.when(F.col("is_captain"), F.col("entry_id"))).alias("captains"),
        F.sum("multiplier").alias("_mult"))
    # One row per gameweek: bounded by the season's fixed number of gameweeks.
    joined = per.join(F.broadcast(managers), "event")
    return joined.select(
        "event", "element", "managers", "owners", "captains",
        (F.col("owners") / F.col("managers")).alias("ownership_share"),
        (F.col("_mult") / F.col("managers")).alias("effective_ownership"))


def chip_usage(payloads: DataFrame) -> DataFrame:
    """Per gameweek and chip played: managers who played it and their share of the gameweek."""
    per = payloads.groupBy("event").agg(F.count(F.lit(1)).alias("_all"))
    chips = (payloads.where(F.col("active_chip").isNotNull())
             .groupBy("event", F.col("active_chip").alias("chip")).agg(F.count(F.lit(1)).alias("managers")))
    joined = chips.join(F.broadcast(per.select("event", "_all")), "event")
    return joined.select("event", "chip", "managers", (F.col("managers") / F.col("_all")).alias("share"))


def captain_returns(payloads: DataFrame, gw_points: DataFrame) -> DataFrame:
    """Per manager and gameweek: captain, multiplier and the points the captaincy brought."""
    captains = F.filter("picks", lambda p: p["is_captain"])
    chosen = F.array_min(F.transform(captains, lambda p: F.struct(
        p["position"].alias("position"), p["element"].alias("element"), p["multiplier"].alias("multiplier"))))
    caps = payloads.select("entry_id", "event", chosen.alias("_c")).select(
        "entry_id", "event", F.col("_c.element").alias("captain"), F.col("_c.multiplier").alias("multiplier"))
    pts = gw_points.select(F.col("player_id").alias("_pid"), F.col("gameweek").alias("_gw"),
                           F.col("points").alias("captain_points"))
    joined = caps.join(pts, (caps["captain"] == pts["_pid"]) & (caps["event"] == pts["_gw"]), "left")
    return joined.select("entry_id", "event", "captain", "multiplier", "captain_points",
                         (F.col("captain_points") * F.col("multiplier")).alias("captain_return"))


def ownership_gap(ownership: DataFrame, gw_points: DataFrame) -> DataFrame:
    """Tracked managers' ownership against the game-wide figure on the gameweek's last snapshot.

    ``gw_points`` must carry ``selected_by_percent`` of its ``as_of`` row.
    """
    pts = gw_points.select(F.col("player_id").alias("element"), F.col("gameweek").alias("event"),
                           F.col("selected_by_percent").alias("feed_pct"))
    joined = ownership.join(pts, ["event", "element"], "inner")
    tracked = F.col("ownership_share") * 100
    return joined.select("event", "element", tracked.alias("tracked_pct"), "feed_pct",
                         (tracked - F.col("feed_pct")).alias("gap"))


def approx_distinct_owners(manager_picks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per player ever picked: estimated distinct managers holding it in any picks payload.

    HyperLogLog++ sketches per player merge across partitions; ``rsd`` is the relative
    standard error.
    """
    picks = manager_picks.select("entry_id", F.explode("picks").alias("p"))
    return picks.groupBy(F.col("p.element").alias("element")).agg(
        F.approx_count_distinct("entry_id", rsd).cast("double").alias("approx_owners"))


# Transfers

def distinct_transfers(transfers_daily: DataFrame, table: DataFrame | None = None) -> DataFrame:
    """One row per distinct transfer identity (manager, gameweek, in, out, time as text).

    Costs come from the identity's newest row; first and last day seen and the number of days
    seen are kept. ``table`` is an earlier result to merge the new days into.
    """
    merged = merge_distinct(table, transfers_daily, TRANSFER_KEY,
                            ["element_in_cost", "element_out_cost"], "snapshot_ts", "snapshot_date")
    return merged.select(*TRANSFER_KEY, "element_in_cost", "element_out_cost", "first_seen",
                         "last_seen", "seen_days", "_ord")


def transfer_log_distinct_merge(transfers: DataFrame) -> DataFrame:
    return transfers.drop("_ord")


def transfer_activity_by_gameweek(transfers: DataFrame) -> DataFrame:
    """Per gameweek and player: distinct transfers in and out and their difference.

    Each transfer is read once and counted for both players; counts combine map-side, so a
    heavily traded player costs no more than any other.
    """
    sides = transfers.select("event", F.inline(F.array(
        F.struct(F.col("element_in").alias("player_id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        F.struct(F.col("element_out").alias("player_id"), F.lit(0).alias("i"), F.lit(1).alias("o")))))
    agg = sides.groupBy("event", "player_id").agg(
        F.sum("i").cast("bigint").alias("transfers_in"), F.sum("o").cast("bigint").alias("transfers_out"))
    return agg.withColumn("net", F.col("transfers_in") - F.col("transfers_out"))


def heavy_hitter_transfers(transfers: DataFrame, support: float = 0.01) -> DataFrame:
    """Players bought in at least ``support`` of distinct transfers, with their counts.

    Counts per bought player are combined map-side, so the result is exact at the cost of an
    aggregate whose size is the number of players; exact counts satisfy any error bound.
    """
    n = transfers.select(F.count(F.lit(1))).scalar()
    counts = transfers.groupBy(F.col("element_in").alias("player_id")).agg(
        F.count(F.lit(1)).cast("double").alias("approx_in"))
    return (counts.where(F.col("approx_in") >= n * support)
            .select("player_id", "approx_in", (F.col("approx_in") / n).alias("share")))


def transfer_cost_check(transfers: DataFrame, player_feed: DataFrame) -> DataFrame:
    """Each distinct transfer's buying price against the feed price of the last run before it.

    An as-of join written as equi-joins. Every feed run of a player is valid until that
    player's next run; closed validity spans are cut into UTC days, and transfers join them on
    (player, day), so each transfer meets only the few runs of its own day and player, never
    the player's whole history. A player's last run is open-ended and joins on the player alone
    (one row per player).
    """
    last = "_pos" if "_pos" in player_feed.columns else "landed_at"
    runs = (player_feed.groupBy("id", "snapshot_ts")
            .agg(F.max_by(F.struct("now_cost"), last)["now_cost"].alias("feed_cost")))
    w = Window.partitionBy("id").orderBy("snapshot_ts")
    spans = runs.withColumn("_until", F.lead("snapshot_ts").over(w))
    closed = (spans.where(F.col("_until").isNotNull())
              .withColumn("_day", F.explode(F.sequence(F.to_date("snapshot_ts"), F.to_date("_until")))))
    open_ended = spans.where(F.col("_until").isNull()).select(
        F.col("id").alias("_oid"), F.col("snapshot_ts").alias("_ots"), F.col("feed_cost").alias("_ocost"))
    t = transfers.select(*TRANSFER_KEY, "element_in_cost",
                         iso_instant(F.col("time")).alias("transferred_at"))
    t = t.withColumn("_day", F.to_date("transferred_at"))
    c = closed.select(F.col("id").alias("_cid"), F.col("_day").alias("_cday"),
                      F.col("snapshot_ts").alias("_cts"), F.col("_until").alias("_cuntil"),
                      F.col("feed_cost").alias("_ccost"))
    in_closed = ((t["element_in"] == c["_cid"]) & (t["_day"] == c["_cday"])
                 & (c["_cts"] <= t["transferred_at"]) & (t["transferred_at"] < c["_cuntil"]))
    joined = t.join(c, in_closed, "left")
    in_open = (joined["element_in"] == open_ended["_oid"]) & (open_ended["_ots"] <= joined["transferred_at"])
    joined = joined.join(open_ended, in_open, "left")
    ref = F.coalesce(F.col("_cts"), F.col("_ots"))
    cost = F.when(F.col("_cts").isNotNull(), F.col("_ccost")).otherwise(F.col("_ocost"))
    return joined.select(
        *TRANSFER_KEY, "transferred_at", "element_in_cost", ref.alias("ref_snapshot_ts"),
        cost.alias("feed_cost"), (F.col("element_in_cost") - cost).alias("cost_diff"))


def transfer_flow_rank(transfers: DataFrame, damping: float = 0.85) -> DataFrame:
    """Stationary score of every traded player over the graph of players sold for players bought.

    Edge weight u -> v is the number of distinct transfers selling u for v.
    """
    from daybook.operators.graph import stationary_scores

    edges = transfers.groupBy(F.col("element_out").alias("src"), F.col("element_in").alias("dst")) \
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return stationary_scores(edges, damping).select(F.col("id").alias("player_id"), "score")


def manager_squad_replay(payloads: DataFrame, transfers: DataFrame) -> DataFrame:
    """Replay each manager's squad from their first picks and report where it differs from the
    squad they sent.

    A player's holding is 1 for each player of the first payload, plus one per transfer in and
    minus one per transfer out in later gameweeks, summed in gameweek order per (manager,
    player); the replayed squad of a gameweek is every player whose running holding is
    positive. Transfers under a free hit are undone a gameweek later. Each window holds one manager's dealings in one player, so its size is bounded
    by the season. One row per (manager, gameweek with a sent squad, player) where the two
    disagree: ``missing`` (replayed, not sent) or ``unexpected`` (sent, not replayed).
    """
    free_hit = F.coalesce(F.col("active_chip") == "freehit", F.lit(False))
    # A squad sent under a free hit is gone a week later, so no replay starts from it.
    first = payloads.where(~free_hit).groupBy("entry_id").agg(F.min("event").alias("_g0"))
    payloads = payloads.join(first, "entry_id").where(F.col("event") >= F.col("_g0")).drop("_g0")
    picks = final_picks(payloads).select("entry_id", "event", "element")
    start = (picks.join(first, "entry_id").where(F.col("event") == F.col("_g0"))
             .select("entry_id", F.col("element").alias("player_id"), "event", F.lit(1).alias("_d")))
    later = transfers.join(first, "entry_id").where(F.col("event") > F.col("_g0"))
    hits = payloads.where(free_hit).select("entry_id", "event", F.lit(True).alias("_hit")).distinct()

    def move(player: str, change: int, weeks: int = 0):
        return F.struct(F.col(player).alias("player_id"), F.lit(change).alias("_d"), (F.col("_week") + weeks).alias("event"))

    lasting = [move("element_in", 1), move("element_out", -1)]
    undone = [move("element_in", -1, 1), move("element_out", 1, 1)]
    moves = (later.join(hits, ["entry_id", "event"], "left").withColumnRenamed("event", "_week")
             .select("entry_id", F.inline(F.when(F.col("_hit"), F.array(*lasting, *undone)).otherwise(F.array(*lasting)))))
    deltas = (start.unionByName(moves.select("entry_id", "player_id", "event", "_d"))
              .groupBy("entry_id", "player_id", "event").agg(F.sum("_d").alias("_d")))
    w = Window.partitionBy("entry_id", "player_id").orderBy("event")
    held = deltas.select("entry_id", "player_id", "event",
                         F.sum("_d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_held"),
                         F.lead("event").over(w).alias("_next"))
    # Each holding lasts from its gameweek until the player's next change (or the season's end).
    last_gw = payloads.select(F.max("event")).scalar()
    spans = held.where(F.col("_held") > 0).select(
        "entry_id", "player_id",
        F.explode(F.sequence("event", F.coalesce(F.col("_next") - 1, last_gw))).alias("event"))
    sent_weeks = payloads.select("entry_id", "event")
    replayed = spans.join(sent_weeks, ["entry_id", "event"], "left_semi")
    sent = picks.select("entry_id", "event", F.col("element").alias("player_id"))
    both = (replayed.withColumn("_r", F.lit(True))
            .join(sent.withColumn("_s", F.lit(True)), ["entry_id", "event", "player_id"], "full"))
    kind = F.when(F.col("_s").isNull(), "missing").when(F.col("_r").isNull(), "unexpected")
    return (both.where(F.col("_r").isNull() | F.col("_s").isNull())
            .select("entry_id", "event", "player_id", kind.alias("kind")))


# Season history

HISTORY_FINAL_COLUMNS = ("entry_id", "event", "points", "total_points", "rank", "overall_rank",
                         "bank_m", "value_m", "event_transfers", "event_transfers_cost",
                         "points_on_bench", "is_final", "last_snapshot_ts")


def gw_history_final_merge(history_daily: DataFrame, table: DataFrame | None = None) -> DataFrame:
    """Upsert each manager-gameweek's newest figures; a later snapshot replaces an earlier one."""
    updates = history_daily.select(
        "entry_id", "event", "snapshot_ts", "points", "total_points", "rank", "overall_rank",
        "bank_m", "value_m", "event_transfers", "event_transfers_cost", "points_on_bench")
    if table is not None:
        table = table.withColumnRenamed("last_snapshot_ts", "snapshot_ts").drop("is_final")
    merged = upsert_latest(table, updates, ["entry_id", "event"], ["snapshot_ts"])
    return merged.select(
        *HISTORY_FINAL_COLUMNS[:-2], F.col("rank").isNotNull().alias("is_final"),
        F.col("snapshot_ts").alias("last_snapshot_ts"))


def manager_league_table(final: DataFrame) -> DataFrame:
    """Per gameweek, each tracked manager's competition rank by season points."""
    ranked = competition_rank(final.select("event", "entry_id", "total_points"), ["event"],
                              "total_points", alias="league_rank")
    return ranked.select("event", "entry_id", "total_points", "league_rank")


def manager_rank_movement(final: DataFrame) -> DataFrame:
    """Overall rank per gameweek and how far it moved since the manager's previous gameweek."""
    w = Window.partitionBy("entry_id").orderBy("event")
    prev = F.lag("overall_rank").over(w)
    return final.select("entry_id", "event", "overall_rank", prev.alias("previous_rank"),
                        (prev - F.col("overall_rank")).alias("rank_change"))


def manager_season_summary(final: DataFrame) -> DataFrame:
    """Per manager: gameweeks, season points, transfer costs, bench points and best gameweek."""
    best = F.max_by(F.struct("points", "event"), F.struct(F.col("points"), -F.col("event")))
    agg = final.groupBy("entry_id").agg(
        F.count(F.lit(1)).alias("gameweeks"),
        F.max_by(F.struct("total_points"), "event")["total_points"].alias("total_points"),
        F.sum("event_transfers_cost").alias("transfer_cost"),
        F.sum("points_on_bench").alias("bench_points"),
        best.alias("_best"))
    return agg.select("entry_id", "gameweeks", "total_points", "transfer_cost", "bench_points",
                      F.col("_best.event").alias("best_event"), F.col("_best.points").alias("best_points"))


# Reference SQL (DuckDB)

_FINAL_PAYLOADS_SQL = f"""
SELECT * FROM (
  SELECT snapshot_date, snapshot_ts, entry_id, event, active_chip, element, position, multiplier,
         is_captain, is_vice_captain, element_type
  FROM ({MANAGER_PICKS_CURRENT_SQL})
) QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY entry_id, event)
"""

TRACKED_OWNERSHIP_SQL = f"""
WITH p AS ({_FINAL_PAYLOADS_SQL}),
m AS (SELECT event, count(DISTINCT entry_id) AS managers FROM p GROUP BY event)
SELECT p.event, element, m.managers, count(DISTINCT entry_id) AS owners,
       count(DISTINCT entry_id) FILTER (WHERE is_captain) AS captains,
       count(DISTINCT entry_id) / m.managers AS ownership_share,
       sum(multiplier) / m.managers AS effective_ownership
FROM p JOIN m USING (event) GROUP BY p.event, element, m.managers
"""

CHIP_USAGE_SQL = f"""
WITH p AS (SELECT DISTINCT entry_id, event, active_chip FROM ({_FINAL_PAYLOADS_SQL})),
m AS (SELECT event, count(*) AS n FROM p GROUP BY event)
SELECT p.event, active_chip AS chip, count(*) AS managers, count(*) / any_value(m.n) AS share
FROM p JOIN m USING (event) WHERE active_chip IS NOT NULL GROUP BY p.event, active_chip
"""

CAPTAIN_RETURNS_SQL = f"""
WITH p AS ({_FINAL_PAYLOADS_SQL}),
pay AS (SELECT DISTINCT entry_id, event FROM p),
c AS (SELECT entry_id, event, arg_min_null(element, position) AS captain, arg_min_null(multiplier, position) AS multiplier
      FROM p WHERE is_captain GROUP BY entry_id, event),
g AS ({PLAYER_GAMEWEEK_POINTS_SQL})
SELECT pay.entry_id, pay.event, c.captain, c.multiplier, g.points AS captain_points,
       g.points * c.multiplier AS captain_return
FROM pay LEFT JOIN c USING (entry_id, event)
LEFT JOIN g ON g.player_id = c.captain AND g.gameweek = pay.event
"""

OWNERSHIP_GAP_SQL = f"""
WITH t AS ({TRACKED_OWNERSHIP_SQL}), g AS ({PLAYER_GAMEWEEK_POINTS_SQL}), pd AS ({PLAYER_DAILY_SQL})
SELECT t.event, t.element, 100 * t.ownership_share AS tracked_pct, pd.selected_by_percent AS feed_pct,
       100 * t.ownership_share - pd.selected_by_percent AS gap
FROM t JOIN g ON g.player_id = t.element AND g.gameweek = t.event
LEFT JOIN pd ON pd.id = g.player_id AND pd.snapshot_date = g.as_of
"""

APPROX_DISTINCT_OWNERS_EXACT_SQL = """
SELECT p.element AS element, count(DISTINCT entry_id)::DOUBLE AS approx_owners
FROM (SELECT entry_id, unnest(picks) AS p FROM manager_picks) GROUP BY 1
"""

TRANSFER_LOG_DISTINCT_MERGE_SQL = f"""
SELECT entry_id, event, element_in, element_out, time,
       arg_max_null(element_in_cost, snapshot_ts) AS element_in_cost,
       arg_max_null(element_out_cost, snapshot_ts) AS element_out_cost,
       min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       count(DISTINCT snapshot_date) AS seen_days
FROM ({MANAGER_TRANSFERS_DAILY_SQL}) GROUP BY entry_id, event, element_in, element_out, time
"""

TRANSFER_ACTIVITY_BY_GAMEWEEK_SQL = f"""
WITH t AS ({TRANSFER_LOG_DISTINCT_MERGE_SQL}),
s AS (SELECT event, element_in AS player_id, 1 AS i, 0 AS o FROM t
      UNION ALL SELECT event, element_out, 0, 1 FROM t)
SELECT event, player_id, sum(i)::BIGINT AS transfers_in, sum(o)::BIGINT AS transfers_out,
       (sum(i) - sum(o))::BIGINT AS net
FROM s GROUP BY event, player_id
"""

HEAVY_HITTER_TRANSFERS_EXACT_SQL = f"""
WITH t AS ({TRANSFER_LOG_DISTINCT_MERGE_SQL}), n AS (SELECT count(*) AS n FROM t)
SELECT element_in AS player_id, count(*)::DOUBLE AS approx_in, count(*) / any_value(n.n) AS share
FROM t, n GROUP BY element_in HAVING count(*) >= 0.01 * any_value(n.n)
"""

TRANSFER_COST_CHECK_SQL = f"""
WITH t AS (
  SELECT entry_id, event, element_in, element_out, time, element_in_cost,
         coalesce(try_strptime(time, '%Y-%m-%dT%H:%M:%S.%fZ'), try_strptime(time, '%Y-%m-%dT%H:%M:%SZ'))::TIMESTAMPTZ AS transferred_at
  FROM ({TRANSFER_LOG_DISTINCT_MERGE_SQL})
), f AS (
  SELECT id, snapshot_ts, arg_max_null(now_cost, landed_at) AS feed_cost FROM player_feed GROUP BY id, snapshot_ts
)
SELECT t.entry_id, t.event, t.element_in, t.element_out, t.time, t.transferred_at, t.element_in_cost,
       f.snapshot_ts AS ref_snapshot_ts, f.feed_cost, t.element_in_cost - f.feed_cost AS cost_diff
FROM t ASOF LEFT JOIN f ON f.id = t.element_in AND f.snapshot_ts <= t.transferred_at
"""

GW_HISTORY_FINAL_MERGE_SQL = f"""
SELECT entry_id, event, points, total_points, rank, overall_rank, bank_m, value_m, event_transfers,
       event_transfers_cost, points_on_bench, rank IS NOT NULL AS is_final, snapshot_ts AS last_snapshot_ts
FROM ({MANAGER_GW_HISTORY_DAILY_SQL})
QUALIFY row_number() OVER (PARTITION BY entry_id, event ORDER BY snapshot_ts DESC) = 1
"""

MANAGER_LEAGUE_TABLE_SQL = f"""
SELECT event, entry_id, total_points,
       rank() OVER (PARTITION BY event ORDER BY total_points DESC NULLS LAST) AS league_rank
FROM ({GW_HISTORY_FINAL_MERGE_SQL})
"""

MANAGER_RANK_MOVEMENT_SQL = f"""
SELECT entry_id, event, overall_rank, lag(overall_rank) OVER w AS previous_rank,
       lag(overall_rank) OVER w - overall_rank AS rank_change
FROM ({GW_HISTORY_FINAL_MERGE_SQL}) WINDOW w AS (PARTITION BY entry_id ORDER BY event)
"""

MANAGER_SEASON_SUMMARY_SQL = f"""
SELECT entry_id, count(*) AS gameweeks, arg_max_null(total_points, event) AS total_points,
       sum(event_transfers_cost)::BIGINT AS transfer_cost, sum(points_on_bench)::BIGINT AS bench_points,
       arg_max(event, (points, -event)) FILTER (WHERE points IS NOT NULL) AS best_event,
       max(points) AS best_points
FROM ({GW_HISTORY_FINAL_MERGE_SQL}) GROUP BY entry_id
"""
