"""Analyses of the player, team, gameweek and fixture history.

Change logs compare each entity's row with its previous snapshot row through one window keyed
by the entity; per-day summaries are plain grouped aggregates with map-side combining; top-k
reports use rank filters, which Spark plans with a partial per-partition limit before the
shuffle so a large day never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.numeric import tenths
from daybook.operators.runs import latest_per_key, newest_rows
from daybook.operators.trends import differs_from_previous, entity_window
from daybook.plans.normalize import (FIXTURES_DAILY_SQL, GAMEWEEKS_DAILY_SQL, PLAYER_DAILY_SQL,
                                     TEAMS_DAILY_SQL)
from daybook.plans.silver import SILVER_PLAYER_DAILY_SQL


# Change logs between consecutive snapshot rows

def price_change_events(players: DataFrame) -> DataFrame:
    """Every change of a player's price between consecutive snapshot rows (gaps do not matter)."""
    w = entity_window("id")
    prev_cost = F.lag("now_cost").over(w)
    df = players.select(
        "snapshot_date", F.col("id").alias("player_id"), "web_name", "now_cost",
        prev_cost.alias("_prev_cost"), F.lag("snapshot_date").over(w).alias("previous_date"))
    df = df.where(F.col("_prev_cost").isNotNull() & F.col("now_cost").isNotNull()
                  & (F.col("now_cost") != F.col("_prev_cost")))
    return df.select(
        "snapshot_date", "player_id", "web_name", "previous_date",
        tenths("_prev_cost").alias("old_price_m"), tenths("now_cost").alias("new_price_m"),
        (tenths("now_cost") - tenths("_prev_cost")).alias("change_m"))


def status_change_log(players: DataFrame) -> DataFrame:
    """Every change of a player's status or news text between consecutive snapshot rows."""
    w = entity_window("id")
    df = players.select(
        "snapshot_date", F.col("id").alias("player_id"), F.lag("status").over(w).alias("old_status"),
        F.col("status").alias("new_status"), "news", "news_added", "chance_of_playing_next_round",
        differs_from_previous(["status", "news"], w).alias("_changed"))
    return df.where("_changed").drop("_changed")


def fixture_reschedule_log(fixtures: DataFrame) -> DataFrame:
    """Every change of a match's gameweek or kickoff between consecutive snapshot days."""
    w = entity_window("id")
    df = fixtures.select(
        F.col("id").alias("fixture_id"), "snapshot_date",
        F.lag("event").over(w).alias("old_event"), F.col("event").alias("new_event"),
        F.lag("kickoff_time").over(w).alias("old_kickoff"), F.col("kickoff_time").alias("new_kickoff"),
        differs_from_previous(["event", "kickoff_time"], w).alias("_changed"))
    return df.where("_changed").drop("_changed")


def gameweek_deadline_changes(gameweeks: DataFrame) -> DataFrame:
    """Every change of a gameweek's deadline between consecutive snapshot days.

    A gameweek listed twice in a day's list counts once, its later (higher ``seq``) entry.
    """
    one = latest_per_key(gameweeks.select("snapshot_date", "id", "seq", "deadline_time"),
                         ["snapshot_date", "id"], ["seq"], ["deadline_time"])
    w = entity_window("id")
    old = F.lag("deadline_time").over(w)
    df = one.select(
        F.col("id").alias("gameweek"), "snapshot_date", old.alias("old_deadline"),
        F.col("deadline_time").alias("new_deadline"),
        differs_from_previous(["deadline_time"], w).alias("_changed"))
    shift = (F.unix_micros("new_deadline") - F.unix_micros("old_deadline")) / F.lit(3_600_000_000.0)
    return df.where("_changed").select(
        "gameweek", "snapshot_date", "old_deadline", "new_deadline", shift.alias("shift_hours"))


def team_rename_log(teams: DataFrame) -> DataFrame:
    """Every change of a team's name or short name between the days it is listed."""
    one = latest_per_key(teams.select("snapshot_date", "id", "seq", "name", "short_name"),
                         ["snapshot_date", "id"], ["seq"], ["name", "short_name"])
    w = entity_window("id")
    df = one.select(
        F.col("id").alias("team_id"), "snapshot_date",
        F.lag("name").over(w).alias("old_name"), F.col("name").alias("new_name"),
        F.lag("short_name").over(w).alias("old_short"), F.col("short_name").alias("new_short"),
        differs_from_previous(["name", "short_name"], w).alias("_changed"))
    return df.where("_changed").drop("_changed")


# Per-day summaries

def daily_market_summary(silver: DataFrame) -> DataFrame:
    """Per day: players listed, price risers and fallers, unavailable players, event transfers."""
    return silver.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("price_chg_1d") > 0).cast("bigint").alias("risers"),
        F.count_if(F.col("price_chg_1d") < 0).cast("bigint").alias("fallers"),
        F.count_if(F.col("status") != "a").cast("bigint").alias("unavailable"),
        F.coalesce(F.sum("transfers_in_event"), F.lit(0)).cast("bigint").alias("transfers_in"),
        F.coalesce(F.sum("transfers_out_event"), F.lit(0)).cast("bigint").alias("transfers_out"),
    )


def position_price_distribution(silver: DataFrame) -> DataFrame:
    """Per day and position: count and min, exact median, mean and max price."""
    return silver.groupBy("snapshot_date", "position").agg(
        F.count(F.lit(1)).alias("players"),
        F.min("price_m").alias("min_price"),
        F.percentile("price_m", 0.5).alias("median_price"),
        F.avg("price_m").alias("mean_price"),
        F.max("price_m").alias("max_price"),
    )


def team_daily_summary(players: DataFrame) -> DataFrame:
    """Per day and team id as listed on the players: size, points, mean ownership, net flow."""
    return players.groupBy("snapshot_date", "team").agg(
        F.max("team_name").alias("team_name"),
        F.count(F.lit(1)).alias("players"),
        F.sum("total_points").alias("total_points"),
        F.avg("selected_by_percent").alias("mean_ownership"),
        F.sum("net_transfers_event").alias("net_transfers"),
    )


def top_movers_per_day(silver: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` biggest ownership risers and fallers by competition rank, ties kept."""
    moved = silver.where(F.col("ownership_chg_1d").isNotNull()).select(
        "snapshot_date", "player_id", "web_name", "ownership_pct", "ownership_chg_1d")
    out = []
    for direction, order in (("up", F.col("ownership_chg_1d").desc()),
                             ("down", F.col("ownership_chg_1d").asc())):
        rank = F.rank().over(Window.partitionBy("snapshot_date").orderBy(order))
        ranked = moved.withColumn("mover_rank", rank).where(F.col("mover_rank") <= k)
        out.append(ranked.select("snapshot_date", F.lit(direction).alias("direction"),
                                 F.col("mover_rank").cast("bigint").alias("mover_rank"),
                                 "player_id", "web_name", "ownership_pct", "ownership_chg_1d"))
    return out[0].unionByName(out[1])


def ownership_calendar_change(silver: DataFrame, days: int = 7) -> DataFrame:
    """Ownership change against the player's latest snapshot at least ``days`` calendar days back."""
    w = (Window.partitionBy("player_id").orderBy(F.unix_date("snapshot_date"))
         .rangeBetween(Window.unboundedPreceding, -days))
    ref = F.last(F.struct(F.col("snapshot_date").alias("d"), F.col("ownership_pct").alias("o"))).over(w)
    df = silver.select("snapshot_date", "player_id", "ownership_pct", ref.alias("_ref"))
    return df.select(
        "snapshot_date", "player_id", "ownership_pct",
        F.col("_ref.d").alias("ref_date"), F.col("_ref.o").alias("ref_ownership"),
        (F.col("ownership_pct") - F.col("_ref.o")).alias("ownership_chg_7cal"))


def ownership_trend_slope(silver: DataFrame, origin: str = "2025-08-01") -> DataFrame:
    """Per player, the least-squares line of ownership on days since ``origin``."""
    pts = silver.where(F.col("ownership_pct").isNotNull()).select(
        "player_id",
        F.datediff("snapshot_date", F.lit(origin).cast("date")).cast("double").alias("x"),
        F.col("ownership_pct").alias("y"))
    agg = pts.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("_cxy"),
        F.var_pop("x").alias("_vx"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
        F.max_by("y", "x").alias("last_ownership"))
    slope = F.when((F.col("n") >= 2) & (F.col("_vx") > 0), F.col("_cxy") / F.col("_vx"))
    return agg.select(
        "player_id", "n", slope.alias("slope"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"), "last_ownership")


def approx_ownership_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: non-null ownership count and approximate 50th, 90th and 99th percentiles.

    ``percentile_approx`` keeps a mergeable sketch per group, so a day's values are never
    gathered in one place; its rank error is at most ``1/accuracy`` of the count.
    """
    q = F.percentile_approx("ownership_pct", [0.5, 0.9, 0.99], accuracy)
    agg = silver.groupBy("snapshot_date").agg(F.count("ownership_pct").alias("players"), q.alias("_q"))
    return agg.select("snapshot_date", "players", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


# Gameweek points

def player_gameweek_points(players: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per player and gameweek, figures from the last snapshot taken while it was current.

    ``extra`` player columns of that snapshot are carried after the standard ones.
    """
    values = ["snapshot_date", "event_points", "total_points", "minutes", *extra]
    rows = players.where(F.col("current_gw").isNotNull()).select("id", "current_gw", *values)
    last = latest_per_key(rows, ["id", "current_gw"], ["snapshot_date"], values)
    return last.select(
        F.col("id").alias("player_id"), F.col("current_gw").alias("gameweek"),
        F.col("event_points").alias("points"), "total_points", "minutes",
        F.col("snapshot_date").alias("as_of"), *extra)


def rolling_form(gw_points: DataFrame, span: int = 4) -> DataFrame:
    """Mean points over each gameweek row and up to ``span - 1`` earlier rows of the player;
    rows_used counts the points averaged (a null contributes to neither)."""
    w = Window.partitionBy("player_id").orderBy("gameweek").rowsBetween(-(span - 1), 0)
    return gw_points.select(
        "player_id", "gameweek", "points",
        F.avg("points").over(w).alias("rolling_points"),
        F.count("points").over(w).alias("rows_used"))


# Player profiles

PROFILE_COLUMNS = ("expected_goals_per_90", "expected_assists_per_90", "expected_goals_conceded_per_90",
                   "saves_per_90", "starts_per_90", "clean_sheets_per_90")


def player_momentum(silver: DataFrame) -> DataFrame:
    """Each player's rises of ownership and price peak, with the newest day's values.

    A rise is a run of rows whose ownership grew since the row before; ``current_rise`` is the one
    that reaches the newest day, 0 if ownership did not grow on it. ``peak_date`` is the last day
    at the highest price. Every step is keyed by player: a table stored by player is not shuffled.
    """
    grew = F.coalesce(F.col("ownership_chg_1d") > 0, F.lit(False))
    upto = entity_window("player_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    newest = F.struct("snapshot_date", "web_name", "price_m", "ownership_pct")
    peak = F.when(F.col("price_m").isNotNull(), F.struct("price_m", "snapshot_date"))
    rises = (silver.withColumn("_rise", F.count_if(~grew).over(upto)).groupBy("player_id", "_rise")
             .agg(F.count_if(grew).alias("rows"), F.count(F.lit(1)).alias("days"),
                  F.max(newest).alias("newest"), F.max(peak).alias("peak")))
    return (rises.groupBy("player_id")
            .agg(F.max("newest").alias("newest"), F.max("peak").alias("peak"), F.sum("days").alias("days"),
                 F.max_by("rows", "_rise").alias("current_rise"), F.max("rows").alias("longest_rise"))
            .select("player_id", "newest.web_name", "newest.snapshot_date", "days", "newest.ownership_pct",
                    "current_rise", "longest_rise", "newest.price_m", F.col("peak.price_m").alias("peak_price_m"),
                    F.col("peak.snapshot_date").alias("peak_date")))


def regular_profiles(players: DataFrame, min_minutes: int = 450) -> DataFrame:
    """Per-90 profiles (nulls as 0) of players with ``min_minutes`` on the table-wide newest day."""
    latest = newest_rows(players, "snapshot_date").where(F.col("minutes") >= min_minutes)
    return latest.select("id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in PROFILE_COLUMNS])


def player_similarity(players: DataFrame, k: int = 5) -> DataFrame:
    """For each regular player on the newest day, the ``k`` most similar others by the cosine of
    their per-90 profiles (ties by id); all-zero profiles are left out."""
    from daybook.operators.neighbours import top_k_cosine

    return top_k_cosine(regular_profiles(players), "id", PROFILE_COLUMNS, k).withColumnRenamed("id", "player_id")


def player_style_clusters(players: DataFrame, k: int = 6, seed: int = 7, max_iterations: int = 100) -> DataFrame:
    """Group regular players into ``k`` playing-style clusters with k-means on standardised
    per-90 profiles, iterating until the centres stop moving (an error beyond ``max_iterations``).

    Uses Spark MLlib's distributed k-means (k-means|| start, fixed seed). Returns each player's
    cluster, the distance to its centre in standard units, and the cluster's size.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    profiles = regular_profiles(players).join(
        newest_rows(players, "snapshot_date").select("id", "web_name", "position"), "id")
    profiles = profiles.checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(PROFILE_COLUMNS), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_z", withMean=True, withStd=True),
        KMeans(featuresCol="_z", predictionCol="cluster", k=k, seed=seed, maxIter=max_iterations, tol=0.0),
    ])
    model = pipeline.fit(profiles)
    if model.stages[-1].summary.numIter >= max_iterations:
        raise RuntimeError(f"cluster centres still move after {max_iterations} iterations")
    centres = model.stages[-1].clusterCenters()
    assigned = model.transform(profiles)
    centre = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])[F.col("cluster")]
    z = vector_to_array("_z")
    dist = F.sqrt(F.aggregate(F.sequence(F.lit(0), F.lit(len(PROFILE_COLUMNS) - 1)), F.lit(0.0),
                              lambda acc, i: acc + F.pow(z[i] - centre[i], 2)))
    out = assigned.select(F.col("id").alias("player_id"), "web_name", "position",
                          F.col("cluster").cast("bigint").alias("cluster"), dist.alias("distance"))
    sizes = out.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return out.join(F.broadcast(sizes), "cluster").select(
        "player_id", "web_name", "position", "cluster", "distance", "cluster_size")


# Fixtures

def newest_fixture_list(fixture_feed: DataFrame) -> DataFrame:
    """Rows of the table's newest fixture run."""
    return fixture_feed.where(F.col("snapshot_ts") == fixture_feed.select(F.max("snapshot_ts")).scalar())


def _team_sides(fixtures: DataFrame) -> DataFrame:
    """Each match once from each team's side (one pass over the data, no union)."""
    sides = F.array(
        F.struct(F.col("team_h").alias("team_id"), F.col("team_h_score").alias("gf"),
                 F.col("team_a_score").alias("ga"), F.col("team_h_difficulty").alias("difficulty")),
        F.struct(F.col("team_a").alias("team_id"), F.col("team_a_score").alias("gf"),
                 F.col("team_h_score").alias("ga"), F.col("team_a_difficulty").alias("difficulty")))
    return fixtures.select("id", "finished", "started", "kickoff_time", F.inline(sides))


def league_standings(fixture_feed: DataFrame) -> DataFrame:
    """League table per team from the finished matches of the newest fixture list."""
    sides = _team_sides(newest_fixture_list(fixture_feed))
    done = F.col("finished") & F.col("gf").isNotNull() & F.col("ga").isNotNull()

    def count(cond):
        return F.count_if(done & cond).cast("bigint")

    agg = sides.groupBy("team_id").agg(
        count(F.lit(True)).alias("played"),
        count(F.col("gf") > F.col("ga")).alias("won"),
        count(F.col("gf") == F.col("ga")).alias("drawn"),
        count(F.col("gf") < F.col("ga")).alias("lost"),
        F.coalesce(F.sum(F.when(done, F.col("gf"))), F.lit(0)).cast("bigint").alias("goals_for"),
        F.coalesce(F.sum(F.when(done, F.col("ga"))), F.lit(0)).cast("bigint").alias("goals_against"))
    return agg.select(
        "team_id", "played", "won", "drawn", "lost", "goals_for", "goals_against",
        (F.col("goals_for") - F.col("goals_against")).alias("goal_difference"),
        (F.col("won") * 3 + F.col("drawn")).alias("points"))


def fixture_difficulty_next(fixture_feed: DataFrame, n: int = 5) -> DataFrame:
    """Per team, mean difficulty of its next ``n`` unplayed, scheduled matches."""
    sides = _team_sides(newest_fixture_list(fixture_feed))
    upcoming = sides.where(~F.col("started") & F.col("kickoff_time").isNotNull())
    w = Window.partitionBy("team_id").orderBy("kickoff_time", "id")
    nxt = upcoming.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= n)
    return nxt.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.avg("difficulty").alias("avg_difficulty"),
        F.min("kickoff_time").alias("first_kickoff"))


def fixture_player_stats(fixture_feed: DataFrame) -> DataFrame:
    """Per finished match (its newest row), one row per listed player statistic and side."""
    newest = latest_per_key(fixture_feed, ["id"], ["snapshot_ts"],
                            ["event", "kickoff_time", "team_h", "team_a", "finished", "stats"])
    done = newest.where(F.col("finished"))
    stats = done.select(F.col("id").alias("fixture_id"), "event", "kickoff_time", "team_h",
                        "team_a", F.inline("stats"))
    sides = stats.select(
        "fixture_id", "event", "kickoff_time", "identifier",
        F.inline(F.array(
            F.struct(F.lit("h").alias("side"), F.col("team_h").alias("team_id"), F.col("h").alias("vals")),
            F.struct(F.lit("a").alias("side"), F.col("team_a").alias("team_id"), F.col("a").alias("vals")))))
    return sides.select("fixture_id", "event", "kickoff_time", "identifier", "side", "team_id",
                        F.inline("vals")).select(
        "fixture_id", "event", "kickoff_time", "identifier", "side", "team_id", "element", "value")


# Reference SQL (DuckDB)

_PD = f"({PLAYER_DAILY_SQL})"
_SILVER = f"({SILVER_PLAYER_DAILY_SQL})"

PRICE_CHANGE_EVENTS_SQL = f"""
WITH x AS (
  SELECT snapshot_date, id AS player_id, web_name, now_cost,
         lag(now_cost) OVER w AS prev_cost, lag(snapshot_date) OVER w AS previous_date
  FROM {_PD} WINDOW w AS (PARTITION BY id ORDER BY snapshot_date)
)
SELECT snapshot_date, player_id, web_name, previous_date, prev_cost / 10.0 AS old_price_m,
       now_cost / 10.0 AS new_price_m, now_cost / 10.0 - prev_cost / 10.0 AS change_m
FROM x WHERE prev_cost IS NOT NULL AND now_cost IS NOT NULL AND now_cost <> prev_cost
"""

STATUS_CHANGE_LOG_SQL = f"""
WITH x AS (
  SELECT snapshot_date, id AS player_id, lag(status) OVER w AS old_status, status AS new_status,
         news, news_added, chance_of_playing_next_round, lag(news) OVER w AS old_news,
         row_number() OVER w AS rn
  FROM {_PD} WINDOW w AS (PARTITION BY id ORDER BY snapshot_date)
)
SELECT snapshot_date, player_id, old_status, new_status, news, news_added, chance_of_playing_next_round
FROM x WHERE rn > 1 AND (old_status IS DISTINCT FROM new_status OR old_news IS DISTINCT FROM news)
"""

FIXTURE_RESCHEDULE_LOG_SQL = f"""
WITH x AS (
  SELECT id AS fixture_id, snapshot_date, lag(event) OVER w AS old_event, event AS new_event,
         lag(kickoff_time) OVER w AS old_kickoff, kickoff_time AS new_kickoff, row_number() OVER w AS rn
  FROM ({FIXTURES_DAILY_SQL}) WINDOW w AS (PARTITION BY id ORDER BY snapshot_date)
)
SELECT fixture_id, snapshot_date, old_event, new_event, old_kickoff, new_kickoff FROM x
WHERE rn > 1 AND (old_event IS DISTINCT FROM new_event OR old_kickoff IS DISTINCT FROM new_kickoff)
"""

GAMEWEEK_DEADLINE_CHANGES_SQL = f"""
WITH one AS (
  SELECT snapshot_date, id, arg_max(deadline_time, seq) AS deadline_time
  FROM ({GAMEWEEKS_DAILY_SQL}) GROUP BY ALL
), x AS (
  SELECT id AS gameweek, snapshot_date, lag(deadline_time) OVER w AS old_deadline,
         deadline_time AS new_deadline, row_number() OVER w AS rn
  FROM one WINDOW w AS (PARTITION BY id ORDER BY snapshot_date)
)
SELECT gameweek, snapshot_date, old_deadline, new_deadline,
       (epoch_us(new_deadline) - epoch_us(old_deadline)) / 3600000000.0 AS shift_hours
FROM x WHERE rn > 1 AND old_deadline IS DISTINCT FROM new_deadline
"""

TEAM_RENAME_LOG_SQL = f"""
WITH one AS (
  SELECT snapshot_date, id, arg_max(name, seq) AS name, arg_max(short_name, seq) AS short_name
  FROM ({TEAMS_DAILY_SQL}) GROUP BY ALL
), x AS (
  SELECT id AS team_id, snapshot_date, lag(name) OVER w AS old_name, name AS new_name,
         lag(short_name) OVER w AS old_short, short_name AS new_short, row_number() OVER w AS rn
  FROM one WINDOW w AS (PARTITION BY id ORDER BY snapshot_date)
)
SELECT team_id, snapshot_date, old_name, new_name, old_short, new_short FROM x
WHERE rn > 1 AND (old_name IS DISTINCT FROM new_name OR old_short IS DISTINCT FROM new_short)
"""

DAILY_MARKET_SUMMARY_SQL = f"""
SELECT snapshot_date, count(*) AS players,
       count(*) FILTER (WHERE price_chg_1d > 0) AS risers,
       count(*) FILTER (WHERE price_chg_1d < 0) AS fallers,
       count(*) FILTER (WHERE status <> 'a') AS unavailable,
       coalesce(sum(transfers_in_event), 0)::BIGINT AS transfers_in,
       coalesce(sum(transfers_out_event), 0)::BIGINT AS transfers_out
FROM {_SILVER} GROUP BY snapshot_date
"""

POSITION_PRICE_DISTRIBUTION_SQL = f"""
SELECT snapshot_date, position, count(*) AS players, min(price_m) AS min_price,
       median(price_m) AS median_price, avg(price_m) AS mean_price, max(price_m) AS max_price
FROM {_SILVER} GROUP BY snapshot_date, position
"""

TEAM_DAILY_SUMMARY_SQL = f"""
SELECT snapshot_date, team, max(team_name) AS team_name, count(*) AS players,
       sum(total_points)::BIGINT AS total_points, avg(selected_by_percent) AS mean_ownership,
       sum(net_transfers_event)::BIGINT AS net_transfers
FROM {_PD} GROUP BY snapshot_date, team
"""

TOP_MOVERS_PER_DAY_SQL = f"""
WITH m AS (SELECT * FROM {_SILVER} WHERE ownership_chg_1d IS NOT NULL),
up AS (SELECT snapshot_date, 'up' AS direction,
              rank() OVER (PARTITION BY snapshot_date ORDER BY ownership_chg_1d DESC) AS mover_rank,
              player_id, web_name, ownership_pct, ownership_chg_1d FROM m),
dn AS (SELECT snapshot_date, 'down' AS direction,
              rank() OVER (PARTITION BY snapshot_date ORDER BY ownership_chg_1d ASC) AS mover_rank,
              player_id, web_name, ownership_pct, ownership_chg_1d FROM m)
SELECT * FROM up WHERE mover_rank <= 10 UNION ALL SELECT * FROM dn WHERE mover_rank <= 10
"""

OWNERSHIP_CALENDAR_CHANGE_SQL = f"""
WITH s AS (SELECT snapshot_date, player_id, ownership_pct FROM {_SILVER})
SELECT s.snapshot_date, s.player_id, s.ownership_pct, r.snapshot_date AS ref_date,
       r.ownership_pct AS ref_ownership, s.ownership_pct - r.ownership_pct AS ownership_chg_7cal
FROM s ASOF LEFT JOIN s r
  ON r.player_id = s.player_id AND r.snapshot_date <= s.snapshot_date - INTERVAL 7 DAY
"""

OWNERSHIP_TREND_SLOPE_SQL = f"""
WITH p AS (
  SELECT player_id, (snapshot_date - DATE '2025-08-01')::DOUBLE AS x, ownership_pct AS y
  FROM {_SILVER} WHERE ownership_pct IS NOT NULL
)
SELECT player_id, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       arg_max(y, x) AS last_ownership
FROM p GROUP BY player_id
"""

APPROX_OWNERSHIP_QUANTILES_EXACT_SQL = f"""
SELECT snapshot_date, count(ownership_pct) AS players,
       quantile_disc(ownership_pct, 0.5) AS p50, quantile_disc(ownership_pct, 0.9) AS p90,
       quantile_disc(ownership_pct, 0.99) AS p99
FROM {_SILVER} GROUP BY snapshot_date
"""

PLAYER_GAMEWEEK_POINTS_SQL = f"""
SELECT id AS player_id, current_gw AS gameweek, arg_max_null(event_points, snapshot_date) AS points,
       arg_max_null(total_points, snapshot_date) AS total_points, arg_max_null(minutes, snapshot_date) AS minutes,
       max(snapshot_date) AS as_of
FROM {_PD} WHERE current_gw IS NOT NULL GROUP BY id, current_gw
"""

ROLLING_FORM_SQL = f"""
SELECT player_id, gameweek, points,
       avg(points) OVER w AS rolling_points, count(points) OVER w AS rows_used
FROM ({PLAYER_GAMEWEEK_POINTS_SQL})
WINDOW w AS (PARTITION BY player_id ORDER BY gameweek ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""

_NEWEST_FIXTURES = "(SELECT * FROM fixture_feed WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM fixture_feed))"

_SIDES_SQL = f"""
SELECT id, finished, started, kickoff_time, team_h AS team_id, team_h_score AS gf, team_a_score AS ga,
       team_h_difficulty AS difficulty FROM {_NEWEST_FIXTURES}
UNION ALL
SELECT id, finished, started, kickoff_time, team_a, team_a_score, team_h_score, team_a_difficulty
FROM {_NEWEST_FIXTURES}
"""

LEAGUE_STANDINGS_SQL = f"""
WITH s AS ({_SIDES_SQL}), d AS (SELECT *, finished AND gf IS NOT NULL AND ga IS NOT NULL AS done FROM s)
SELECT team_id,
       count(*) FILTER (WHERE done) AS played,
       count(*) FILTER (WHERE done AND gf > ga) AS won,
       count(*) FILTER (WHERE done AND gf = ga) AS drawn,
       count(*) FILTER (WHERE done AND gf < ga) AS lost,
       coalesce(sum(gf) FILTER (WHERE done), 0)::BIGINT AS goals_for,
       coalesce(sum(ga) FILTER (WHERE done), 0)::BIGINT AS goals_against,
       (coalesce(sum(gf) FILTER (WHERE done), 0) - coalesce(sum(ga) FILTER (WHERE done), 0))::BIGINT AS goal_difference,
       (3 * count(*) FILTER (WHERE done AND gf > ga) + count(*) FILTER (WHERE done AND gf = ga))::BIGINT AS points
FROM d GROUP BY team_id
"""

FIXTURE_DIFFICULTY_NEXT5_SQL = f"""
WITH s AS ({_SIDES_SQL}),
u AS (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY kickoff_time, id) AS k
      FROM s WHERE NOT started AND kickoff_time IS NOT NULL)
SELECT team_id, count(*) AS n_matches, avg(difficulty) AS avg_difficulty, min(kickoff_time) AS first_kickoff
FROM u WHERE k <= 5 GROUP BY team_id
"""

FIXTURE_PLAYER_STATS_SQL = """
WITH f AS (SELECT * FROM fixture_feed QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY id)),
s AS (SELECT id, event, kickoff_time, team_h, team_a, unnest(stats) AS st FROM f WHERE finished),
h AS (SELECT id, event, kickoff_time, st.identifier AS identifier, 'h' AS side, team_h AS team_id,
             unnest(st.h) AS v FROM s),
a AS (SELECT id, event, kickoff_time, st.identifier AS identifier, 'a' AS side, team_a AS team_id,
             unnest(st.a) AS v FROM s)
SELECT id AS fixture_id, event, kickoff_time, identifier, side, team_id, v.element AS element, v.value AS value FROM h
UNION ALL
SELECT id, event, kickoff_time, identifier, side, team_id, v.element, v.value FROM a
"""

PLAYER_SIMILARITY_SQL = f"""
WITH p AS (
  SELECT id, coalesce(expected_goals_per_90, 0) AS a, coalesce(expected_assists_per_90, 0) AS b,
         coalesce(expected_goals_conceded_per_90, 0) AS c, coalesce(saves_per_90, 0) AS d,
         coalesce(starts_per_90, 0) AS e, coalesce(clean_sheets_per_90, 0) AS f
  FROM {_PD} WHERE snapshot_date = (SELECT max(snapshot_date) FROM player_feed) AND minutes >= 450
), n AS (SELECT *, sqrt(a*a + b*b + c*c + d*d + e*e + f*f) AS nrm FROM p WHERE a*a + b*b + c*c + d*d + e*e + f*f > 0),
s AS (
  SELECT x.id AS player_id, y.id AS neighbour_id,
         (x.a*y.a + x.b*y.b + x.c*y.c + x.d*y.d + x.e*y.e + x.f*y.f) / (x.nrm * y.nrm) AS similarity
  FROM n x JOIN n y ON x.id <> y.id
)
SELECT player_id, row_number() OVER (PARTITION BY player_id ORDER BY similarity DESC, neighbour_id) AS neighbour_rank,
       neighbour_id, similarity
FROM s QUALIFY neighbour_rank <= 5
"""

PLAYER_MOMENTUM_SQL = f"""
WITH s AS ({SILVER_PLAYER_DAILY_SQL}),
numbered AS (
  SELECT *, coalesce(ownership_chg_1d > 0, false) AS grew,
         row_number() OVER (PARTITION BY player_id ORDER BY snapshot_date) AS n,
         max(price_m) OVER (PARTITION BY player_id) AS peak_price_m
  FROM s),
runs AS (
  SELECT *, n - coalesce(max(CASE WHEN NOT grew THEN n END) OVER (PARTITION BY player_id ORDER BY snapshot_date), 0) AS rise
  FROM numbered)
SELECT player_id, arg_max(struct_pack(v := web_name), snapshot_date).v AS web_name, max(snapshot_date) AS snapshot_date,
       count(*) AS days, arg_max(struct_pack(v := ownership_pct), snapshot_date).v AS ownership_pct,
       arg_max(rise, snapshot_date) AS current_rise, max(rise) AS longest_rise,
       arg_max(struct_pack(v := price_m), snapshot_date).v AS price_m, any_value(peak_price_m) AS peak_price_m,
       max(CASE WHEN price_m = peak_price_m THEN snapshot_date END) AS peak_date
FROM runs GROUP BY player_id
"""
