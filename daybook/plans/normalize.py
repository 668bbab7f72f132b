"""Daily snapshot tables built from the landed feeds.

Every builder keeps only each day's latest run, so a rerun later the same day replaces the
earlier one, and returns a DataFrame with one row per entity per day. Nothing here collects
data to the driver; the per-day summaries that are broadcast hold one row per calendar day.

With ``by_day`` a builder's rows come out gathered by day, ready for a store that is partitioned by
day. Rows are then moved once, before derived columns widen them or lists are unfolded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.nested import flatten, is_json_object
from daybook.functions.numeric import parse_decimal, tenths
from daybook.operators.lookups import attach_by_day, lookup
from daybook.operators.runs import first_flagged, latest_per_key, latest_run_per_day
from daybook.sources.schemas import ENTRY_BODY

# Numeric text columns that the player table carries as doubles.
PLAYER_NUMERIC = (
    "selected_by_percent", "form", "expected_goals", "expected_assists",
    "expected_goals_per_90", "expected_assists_per_90", "expected_goal_involvements_per_90",
    "expected_goals_conceded_per_90", "saves_per_90", "starts_per_90", "clean_sheets_per_90",
)

# Player table columns, in order; feed columns first, derived columns last.
DERIVED_PLAYER_COLUMNS = ("price_m", "team_name", "team_short", "position", "net_transfers_event",
                          "current_gw")
PLAYER_COLUMNS = (
    "snapshot_date", "snapshot_ts", "id", "web_name", "team", "element_type", "status", "news",
    "news_added", "chance_of_playing_next_round", "now_cost", "selected_by_percent",
    "transfers_in", "transfers_out", "transfers_in_event", "transfers_out_event",
    "total_points", "event_points", "form", "minutes", "starts", "expected_goals",
    "expected_assists", "expected_goals_per_90", "expected_assists_per_90",
    "expected_goal_involvements_per_90", "expected_goals_conceded_per_90", "saves_per_90",
    "starts_per_90", "clean_sheets_per_90", "penalties_order",
    "corners_and_indirect_freekicks_order", "direct_freekicks_order",
    "price_m", "team_name", "team_short", "position", "net_transfers_event", "current_gw",
)
FEED_COLUMNS = tuple(c for c in PLAYER_COLUMNS if c not in DERIVED_PLAYER_COLUMNS)


def current_gameweeks(gameweek_feed: DataFrame) -> DataFrame:
    """Per day of the latest gameweek list: current and next gameweek and current-flag count.

    current_gw and next_gw are the first flagged entries in list order; the deadline is the
    current entry's. One row per day, so the result is bounded by the calendar.
    """
    gw = latest_run_per_day(gameweek_feed)
    days = gw.groupBy("snapshot_date").agg(
        F.count_if(F.col("is_current")).alias("flagged_current"),
        F.min_by(F.when(F.col("is_current"), F.struct("id", "deadline_time")),
                 F.when(F.col("is_current"), F.col("seq"))).alias("_cur"),
        F.min_by(F.when(F.col("is_next"), F.col("id")),
                 F.when(F.col("is_next"), F.col("seq"))).alias("next_gw"),
    )
    return days.select(
        "snapshot_date",
        F.col("_cur.id").alias("current_gw"),
        "next_gw",
        F.col("flagged_current").cast("bigint").alias("flagged_current"),
        F.col("_cur.deadline_time").alias("deadline"),
    )


def _gathered(df: DataFrame, by_day: bool) -> DataFrame:
    return df.hint("rebalance", "snapshot_date") if by_day else df


def _last_listings(players: DataFrame, moved_by: str) -> DataFrame:
    """One row per player and day, its last listing where ``_pos`` tells, after a shuffle by one column."""
    players = players.repartition(moved_by)
    if "_pos" not in players.columns:
        return players.dropDuplicates(["snapshot_date", "id"])
    # The window's sort, (id, snapshot_date, position), also serves later per-player windows.
    last = Window.partitionBy("id", "snapshot_date").orderBy(F.col("_pos").desc())
    return players.withColumn("_k", F.row_number().over(last)).where("_k = 1").drop("_k", "_pos")


def player_daily(player_feed: DataFrame, team_feed: DataFrame, position_types: DataFrame,
                 gameweek_feed: DataFrame, combine_copies: bool = False, also: tuple[str, ...] = (),
                 by_day: bool = False) -> DataFrame:
    """One enriched row per player per day.

    Numeric text is parsed (anything but a finite decimal is null), prices are in millions,
    team and position come from the same day's lists, net transfers are in minus out and
    current_gw is the day's first gameweek flagged current. A player listed twice in a run
    counts once (its last listing, when the input carries ``_pos``). The shuffle that removes
    repeated listings is keyed by player id alone, so later per-player windows reuse it.

    With ``combine_copies`` the copies of a (player, day) are first collapsed by a map-side
    partial aggregate, so a feed that repeats one player very many times never sends the
    copies through the shuffle; this costs a second shuffle. Feed columns named in ``also`` are
    carried along behind the others. With ``by_day`` repeated listings are removed last, by a shuffle
    keyed by the day, so that no lookup scatters the days again.
    """
    listed = "_pos" in player_feed.columns
    feed_cols = [*(c for c in PLAYER_COLUMNS if c in FEED_COLUMNS), *also]
    players = latest_run_per_day(player_feed).select(*feed_cols, *(["_pos"] if listed else []))
    if combine_copies:
        order = ["_pos"] if listed else [F.lit(0)]
        players = latest_per_key(players, ["snapshot_date", "id"], order,
                                 [c for c in feed_cols if c not in ("snapshot_date", "id")])
        players = players.repartition("id")
    elif not by_day:
        players = _last_listings(players, "id")
    players = players.withColumns({c: parse_decimal(c) for c in PLAYER_NUMERIC})
    players = players.withColumns({
        "price_m": tenths("now_cost"),
        "net_transfers_event": F.col("transfers_in_event") - F.col("transfers_out_event"),
    })
    teams = latest_run_per_day(team_feed)
    players = lookup(players, teams, {"snapshot_date": "snapshot_date", "team": "id"},
                     {"name": "team_name", "short_name": "team_short"})
    positions = latest_run_per_day(position_types)
    players = lookup(players, positions, {"snapshot_date": "snapshot_date", "element_type": "id"},
                     {"singular_name_short": "position"})
    players = attach_by_day(players, current_gameweeks(gameweek_feed), cols=["current_gw"])
    if by_day:
        players = _last_listings(players, "snapshot_date")
    return players.select(*PLAYER_COLUMNS, *also)


def teams_daily(team_feed: DataFrame, by_day: bool = False) -> DataFrame:
    """The latest team list of each day, entry by entry, as sent."""
    return _gathered(latest_run_per_day(team_feed), by_day)


def gameweeks_daily(gameweek_feed: DataFrame, by_day: bool = False) -> DataFrame:
    """The latest gameweek list of each day with nested objects flattened ('_'-joined names)."""
    return flatten(_gathered(latest_run_per_day(gameweek_feed), by_day), sep="_")


def fixtures_daily(fixture_feed: DataFrame, by_day: bool = False) -> DataFrame:
    """The latest fixture list of each day, match statistics kept as a whole list."""
    return _gathered(latest_run_per_day(fixture_feed), by_day)


def landed_copies(entry_payloads: DataFrame) -> DataFrame:
    """Run, manager and body hash of every body that landed more than once, with its smallest request id."""
    # A map-side-combined aggregate keyed by the body's SHA-256, not the text itself: even a body
    # landed very many times never gathers in one window partition.
    return (entry_payloads.groupBy("snapshot_ts", "entry_id", _body_key().alias("_body_key"))
            .agg(F.min("request_id").alias("_first_id"), F.max("request_id").alias("_last_id"))
            .where("_last_id > _first_id").drop("_last_id"))


def _body_key() -> Column:
    return F.unhex(F.sha2(F.col("body"), 256))


def classify_entry_requests(entry_payloads: DataFrame, copies: DataFrame | None = None) -> DataFrame:
    """Every manager profile request with a verdict, the first rule that applies:

    ``not_found`` (status 404), ``invalid_json`` (body null or not one complete JSON object),
    ``duplicate`` (the same run, manager and byte-identical body under a smaller request id) or
    ``ok``. ``body_bytes`` is the body's UTF-8 length. ``copies`` may give the stored rows of
    :func:`landed_copies`: while they are few, no body is then moved.
    """
    copies = landed_copies(entry_payloads) if copies is None else copies
    keyed = entry_payloads.withColumn("_body_key", _body_key())
    df = keyed.join(copies, ["snapshot_ts", "entry_id", "_body_key"], "left")
    verdict = (F.when(F.col("status") == 404, "not_found")
                .when(F.col("body").isNull() | ~is_json_object(F.col("body")), "invalid_json")
                .when(F.col("request_id") > F.col("_first_id"), "duplicate")
                .otherwise("ok"))
    return df.select(
        "request_id", "snapshot_date", "snapshot_ts", "fetched_at", "entry_id", "status", "body",
        verdict.alias("verdict"),
        F.octet_length("body").cast("bigint").alias("body_bytes"),
    )


def manager_entry_daily(entry_payloads: DataFrame, by_day: bool = False) -> DataFrame:
    """One flattened manager profile per manager per day, parsed from the landed bodies.

    Only a day's latest run counts; 404s and bodies that are not one JSON object are left out
    (see ``classify_entry_requests`` for the set-aside rows); a body landed twice counts once.
    """
    latest = latest_run_per_day(entry_payloads)
    usable = latest.where((F.col("status") == 200) & F.col("body").isNotNull()
                          & is_json_object(F.col("body")))
    keys = ["snapshot_date", "entry_id"]
    if by_day:
        # Managers are many: a day is split over a few tasks, each with all requests of its managers.
        usable = usable.withColumn("_part", F.pmod(F.hash("entry_id"), F.lit(4))).repartition("snapshot_date", "_part")
        keys.append("_part")
    one = (usable.groupBy(*keys)
           .agg(F.min_by(F.struct("snapshot_ts", "body"), F.col("request_id")).alias("_r")))
    parsed = one.select(
        "snapshot_date", F.col("_r.snapshot_ts").alias("snapshot_ts"), "entry_id",
        F.from_json(F.col("_r.body"), " ".join(ENTRY_BODY.split())).alias("_body"),
    )
    flat = flatten(parsed.select("snapshot_date", "snapshot_ts", "entry_id", "_body"), sep="_")
    return flat.toDF(*[c.removeprefix("_body_") for c in flat.columns])


def manager_gw_history_daily(manager_history: DataFrame, by_day: bool = False) -> DataFrame:
    """Each manager's season history as sent by each day's latest run, money in millions."""
    return _gathered(latest_run_per_day(manager_history), by_day).withColumns({
        "value_m": tenths("value"),
        "bank_m": tenths("bank"),
    })


PICK_COLUMNS = ("element", "position", "multiplier", "is_captain", "is_vice_captain", "element_type")


def manager_picks_current(manager_picks: DataFrame, gameweek_feed: DataFrame, by_day: bool = False) -> DataFrame:
    """One row per pick of each manager's payload for the day's current gameweek.

    A stale payload for another gameweek, a day with no current gameweek and an empty list
    give no rows.
    """
    current = first_flagged(latest_run_per_day(gameweek_feed), ["snapshot_date"], "is_current",
                            alias="event")
    picks = latest_run_per_day(manager_picks).join(
        F.broadcast(current), ["snapshot_date", "event"], "left_semi")
    return _gathered(picks, by_day).select("snapshot_date", "snapshot_ts", "entry_id", "event", "active_chip",
                                           F.inline("picks")).select(
        "snapshot_date", "snapshot_ts", "entry_id", "event", "active_chip", *PICK_COLUMNS)


def manager_transfers_daily(manager_transfers: DataFrame, by_day: bool = False) -> DataFrame:
    """Each manager's whole transfer log as sent by each day's latest run, prices in millions."""
    return _gathered(latest_run_per_day(manager_transfers), by_day).withColumns({
        "element_in_m": tenths("element_in_cost"),
        "element_out_m": tenths("element_out_cost"),
    })


# Reference SQL (DuckDB) for the builders above, over the landed tables registered as views.

LATEST_RUN = "QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY snapshot_date)"

_DECIMAL_SQL = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _num_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_DECIMAL_SQL}') THEN TRY_CAST({c} AS DOUBLE) END AS {c}"


CURRENT_GAMEWEEKS_SQL = f"""
WITH gw AS (SELECT * FROM gameweek_feed {LATEST_RUN})
SELECT snapshot_date,
       arg_min(id, seq) FILTER (WHERE is_current) AS current_gw,
       arg_min(id, seq) FILTER (WHERE is_next) AS next_gw,
       count(*) FILTER (WHERE is_current)::BIGINT AS flagged_current,
       arg_min(deadline_time, seq) FILTER (WHERE is_current) AS deadline
FROM gw GROUP BY snapshot_date
"""

PLAYER_DAILY_SQL = f"""
WITH p AS (
  SELECT * FROM player_feed {LATEST_RUN}
), p1 AS (
  SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY snapshot_date, id) = 1
), t AS (
  SELECT snapshot_date, id, arg_max(name, seq) AS team_name, arg_max(short_name, seq) AS team_short
  FROM (SELECT * FROM team_feed {LATEST_RUN}) GROUP BY ALL
), e AS (
  SELECT snapshot_date, id, arg_max(singular_name_short, seq) AS position
  FROM (SELECT * FROM position_types {LATEST_RUN}) GROUP BY ALL
), g AS ({CURRENT_GAMEWEEKS_SQL})
SELECT p1.snapshot_date, p1.snapshot_ts, p1.id, web_name, team, element_type, status, news,
       news_added, chance_of_playing_next_round, now_cost, {_num_sql('selected_by_percent')},
       transfers_in, transfers_out, transfers_in_event, transfers_out_event, total_points,
       event_points, {_num_sql('form')}, minutes, starts, {_num_sql('expected_goals')},
       {_num_sql('expected_assists')}, {_num_sql('expected_goals_per_90')},
       {_num_sql('expected_assists_per_90')}, {_num_sql('expected_goal_involvements_per_90')},
       {_num_sql('expected_goals_conceded_per_90')}, {_num_sql('saves_per_90')},
       {_num_sql('starts_per_90')}, {_num_sql('clean_sheets_per_90')}, penalties_order,
       corners_and_indirect_freekicks_order, direct_freekicks_order,
       now_cost / 10.0 AS price_m, t.team_name, t.team_short, e.position,
       transfers_in_event - transfers_out_event AS net_transfers_event, g.current_gw
FROM p1
LEFT JOIN t ON t.snapshot_date = p1.snapshot_date AND t.id = p1.team
LEFT JOIN e ON e.snapshot_date = p1.snapshot_date AND e.id = p1.element_type
LEFT JOIN g ON g.snapshot_date = p1.snapshot_date
"""

TEAMS_DAILY_SQL = f"SELECT * FROM team_feed {LATEST_RUN}"

GAMEWEEKS_DAILY_SQL = f"""
SELECT * EXCLUDE (top_element_info, most_captained, most_vice_captained, transfers_made),
       top_element_info.id AS top_element_info_id, top_element_info.points AS top_element_info_points,
       transfers_made, most_captained, most_vice_captained
FROM gameweek_feed {LATEST_RUN}
"""

FIXTURES_DAILY_SQL = f"SELECT * FROM fixture_feed {LATEST_RUN}"

MANAGER_GW_HISTORY_DAILY_SQL = f"""
SELECT *, value / 10.0 AS value_m, bank / 10.0 AS bank_m FROM manager_history {LATEST_RUN}
"""

MANAGER_TRANSFERS_DAILY_SQL = f"""
SELECT *, element_in_cost / 10.0 AS element_in_m, element_out_cost / 10.0 AS element_out_m
FROM manager_transfers {LATEST_RUN}
"""

MANAGER_PICKS_CURRENT_SQL = f"""
WITH g AS ({CURRENT_GAMEWEEKS_SQL}),
mp AS (SELECT * FROM manager_picks {LATEST_RUN}),
u AS (
  SELECT mp.snapshot_date, mp.snapshot_ts, mp.entry_id, mp.event, mp.active_chip, unnest(mp.picks) AS pk
  FROM mp JOIN g ON g.snapshot_date = mp.snapshot_date AND g.current_gw = mp.event
)
SELECT snapshot_date, snapshot_ts, entry_id, event, active_chip, pk.element, pk.position,
       pk.multiplier, pk.is_captain, pk.is_vice_captain, pk.element_type
FROM u
"""

PAYLOAD_VALIDATION_SQL = """
SELECT request_id, snapshot_date, entry_id, status,
  CASE WHEN status = 404 THEN 'not_found'
       WHEN body IS NULL OR NOT coalesce(json_valid(body), false) OR json_type(body::JSON) <> 'OBJECT' THEN 'invalid_json'
       WHEN request_id > min(request_id) OVER (PARTITION BY snapshot_ts, entry_id, body) THEN 'duplicate'
       ELSE 'ok' END AS verdict,
  octet_length(encode(body))::BIGINT AS body_bytes
FROM entry_payloads
"""

MANAGER_ENTRY_DAILY_SQL = f"""
WITH e AS (SELECT * FROM entry_payloads {LATEST_RUN}),
ok AS (
  SELECT * FROM e
  WHERE status = 200 AND body IS NOT NULL AND coalesce(json_valid(body), false)
    AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, entry_id ORDER BY request_id) = 1
),
j AS (
  SELECT snapshot_date, snapshot_ts, entry_id, json_transform(body, '{{
    "id": "BIGINT", "joined_time": "VARCHAR", "started_event": "BIGINT", "favourite_team": "BIGINT",
    "player_first_name": "VARCHAR", "player_last_name": "VARCHAR", "player_region_id": "BIGINT",
    "player_region_name": "VARCHAR", "player_region_iso_code_short": "VARCHAR",
    "summary_overall_points": "BIGINT", "summary_overall_rank": "BIGINT", "summary_event_points": "BIGINT",
    "current_event": "BIGINT",
    "leagues": {{"classic": [{{"entry_rank": "BIGINT", "id": "BIGINT", "name": "VARCHAR"}}], "h2h": ["VARCHAR"],
                "cup": {{"status": {{"qualification_state": "VARCHAR"}}}}}},
    "name": "VARCHAR", "name_change_blocked": "BOOLEAN", "last_deadline_bank": "BIGINT",
    "last_deadline_value": "BIGINT", "last_deadline_total_transfers": "BIGINT"}}') AS b
  FROM ok
)
SELECT snapshot_date, snapshot_ts, entry_id, b.id, b.joined_time, b.started_event, b.favourite_team,
       b.player_first_name, b.player_last_name, b.player_region_id, b.player_region_name,
       b.player_region_iso_code_short, b.summary_overall_points, b.summary_overall_rank,
       b.summary_event_points, b.current_event, b.leagues.classic AS leagues_classic,
       b.leagues.h2h AS leagues_h2h, b.leagues.cup.status.qualification_state AS leagues_cup_status_qualification_state,
       b.name, b.name_change_blocked, b.last_deadline_bank, b.last_deadline_value, b.last_deadline_total_transfers
FROM j
"""
