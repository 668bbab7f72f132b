"""Runnable jobs: each takes a session and the root folder of the landed tables.

Each job reads ``<root>/<table>.parquet`` for the tables it needs, builds its plan from the
library's builders and returns the result as a lazy DataFrame. Jobs that write files do so in a
fresh folder below the cluster's checkpoint folder and return what they read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daybook.plans import (analytics, dimensions, forecasts, gold, managers, normalize, quality,
                           season, silver, squads, strength, warehouse)
from daybook.session import fresh_dir, use_utc
from daybook.sources import archive, bodies, catalog, storage
from daybook.sources.keyed import DailyTable, VersionedTable
from daybook.sources.landed import Landed


def _landed(spark: SparkSession, root: str) -> Landed:
    use_utc(spark)
    return Landed(spark, root)


def load_player_daily(t: Landed) -> DataFrame:
    return normalize.player_daily(t.listed("player_feed"), t.team_feed, t.position_types, t.gameweek_feed)


def load_silver_player_daily(t: Landed) -> DataFrame:
    return silver.silver_player_daily(load_player_daily(t))


def _feed_days(t: Landed) -> DataFrame:
    """The landed player feed's days: every one of them survives into the player table."""
    return t.player_feed.select("snapshot_date")


def load_silver_manager_transfers(t: Landed) -> DataFrame:
    return silver.silver_manager_transfers(normalize.manager_transfers_daily(t.manager_transfers))


def _merged_by_day(spark: SparkSession, rows: DataFrame, purpose: str,
                   merge: Callable[[DataFrame | None, DataFrame], DataFrame], in_order: bool = False) -> DataFrame:
    """Store ``rows`` by day and merge them into a keyed table: the history in one go, then the
    newest days one at a time, as they would arrive."""
    work = fresh_dir(spark, purpose)
    storage.write_snapshot(rows, f"{work}/daily")
    table = DailyTable(spark, f"{work}/daily", f"{work}/table", rows.schema, merge, in_order)
    for until in [*table.stored_days()][-3:-1]:
        table.catch_up(until)
    table.catch_up()
    return table.read()


# Daily snapshot tables

def player_daily(spark: SparkSession, root: str) -> DataFrame:
    """One enriched row per player per day: parsed numbers, price in millions, team, position,
    net transfers and current gameweek."""
    return load_player_daily(_landed(spark, root))


def teams_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each day's latest team list, entry by entry, for later joins."""
    return normalize.teams_daily(_landed(spark, root).team_feed)


def gameweeks_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each day's latest gameweek list with nested objects flattened."""
    return normalize.gameweeks_daily(_landed(spark, root).gameweek_feed)


def fixtures_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each day's latest fixture list with match statistics kept whole."""
    return normalize.fixtures_daily(_landed(spark, root).fixture_feed)


def manager_entry_daily(spark: SparkSession, root: str) -> DataFrame:
    """Parsed manager profiles; 404s and unparsable bodies are set aside with their request id."""
    payloads = _landed(spark, root).entry_payloads
    _, rejected = quality.payload_verdicts(payloads)
    set_aside = f"{fresh_dir(spark, 'entry-rejects')}/entry_payloads"
    rejected.where("verdict <> 'duplicate'").write.parquet(set_aside)
    return normalize.manager_entry_daily(payloads)


def manager_gw_history_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each manager's gameweek history as sent each day, value and bank in millions."""
    return normalize.manager_gw_history_daily(_landed(spark, root).manager_history)


def manager_picks_current(spark: SparkSession, root: str) -> DataFrame:
    """Each manager's picks for the day's current gameweek, one row per pick."""
    t = _landed(spark, root)
    return normalize.manager_picks_current(t.manager_picks, t.gameweek_feed)


def manager_transfers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each manager's whole transfer log as sent each day, prices in millions."""
    return normalize.manager_transfers_daily(_landed(spark, root).manager_transfers)


def current_gameweek_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day: first gameweek flagged current and next, how many claimed current, its deadline."""
    return normalize.current_gameweeks(_landed(spark, root).gameweek_feed)


# Silver and gold

def silver_player_daily(spark: SparkSession, root: str) -> DataFrame:
    """The silver player table: 25 base columns and 7 trend columns per player per day."""
    return load_silver_player_daily(_landed(spark, root))


def silver_manager_transfers(spark: SparkSession, root: str) -> DataFrame:
    """The typed and renamed transfer log, one row per transfer as sent each day."""
    return load_silver_manager_transfers(_landed(spark, root))


def gold_movers(spark: SparkSession, root: str) -> DataFrame:
    """Latest-day movers outside the squad who have played, with transfer pressure."""
    t = _landed(spark, root)
    return gold.gold_movers(load_silver_player_daily(t), t.squad_roster, days=_feed_days(t))


def gold_squad_latest(spark: SparkSession, root: str) -> DataFrame:
    """The squad's latest-day silver rows with their role."""
    t = _landed(spark, root)
    return gold.gold_squad_latest(load_silver_player_daily(t), t.squad_roster, days=_feed_days(t))


def gold_value_vs_ownership(spark: SparkSession, root: str) -> DataFrame:
    """Latest-day value against ownership for players with 180 minutes or more."""
    t = _landed(spark, root)
    return gold.gold_value_vs_ownership(load_silver_player_daily(t), days=_feed_days(t))


def gold_transfer_log(spark: SparkSession, root: str) -> DataFrame:
    """The transfer log with every name seen for sold and bought players, repeats kept."""
    t = _landed(spark, root)
    return gold.gold_transfer_log(load_silver_manager_transfers(t), t.player_feed)


def gold_transfer_log_deduped(spark: SparkSession, root: str) -> DataFrame:
    """Each manager's newest transfer log with one current name per player."""
    t = _landed(spark, root)
    return gold.gold_transfer_log_deduped(load_silver_manager_transfers(t), t.listed("player_feed"))


def name_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Every (id, display name) pair seen, with first and last day."""
    return gold.name_pairs(_landed(spark, root).player_feed)


def unmatched_squad_names(spark: SparkSession, root: str) -> DataFrame:
    """Roster names that match no display name on any day."""
    t = _landed(spark, root)
    return gold.unmatched_squad_names(t.squad_roster, t.player_feed)


# Player, team, gameweek and fixture analyses

def price_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Every price change between a player's consecutive snapshot rows."""
    return analytics.price_change_events(load_player_daily(_landed(spark, root)))


def status_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a player's status or news between consecutive snapshot rows."""
    return analytics.status_change_log(load_player_daily(_landed(spark, root)))


def fixture_reschedule_log(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a match's gameweek or kickoff between consecutive days."""
    return analytics.fixture_reschedule_log(normalize.fixtures_daily(_landed(spark, root).fixture_feed))


def gameweek_deadline_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a gameweek's deadline between consecutive days."""
    return analytics.gameweek_deadline_changes(normalize.gameweeks_daily(_landed(spark, root).gameweek_feed))


def team_rename_log(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a team's name or short name between the days it is listed."""
    return analytics.team_rename_log(normalize.teams_daily(_landed(spark, root).team_feed))


def daily_market_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day: players, price risers and fallers, unavailable players, event transfers."""
    return analytics.daily_market_summary(load_silver_player_daily(_landed(spark, root)))


def position_price_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per day and position: count and min, median, mean and max price."""
    return analytics.position_price_distribution(load_silver_player_daily(_landed(spark, root)))


def team_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day and team: players, points, mean ownership and net event transfers."""
    return analytics.team_daily_summary(load_player_daily(_landed(spark, root)))


def top_movers_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the ten biggest ownership risers and fallers, ties at the cut kept."""
    return analytics.top_movers_per_day(load_silver_player_daily(_landed(spark, root)))


def ownership_calendar_change(spark: SparkSession, root: str) -> DataFrame:
    """Ownership change against the snapshot at least seven calendar days back."""
    return analytics.ownership_calendar_change(load_silver_player_daily(_landed(spark, root)))


def ownership_trend_slope(spark: SparkSession, root: str) -> DataFrame:
    """Per player, the least-squares trend of ownership per day."""
    return analytics.ownership_trend_slope(load_silver_player_daily(_landed(spark, root)))


def approx_ownership_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per day, approximate median, 90th and 99th percentile of ownership."""
    return analytics.approx_ownership_quantiles(load_silver_player_daily(_landed(spark, root)))


def player_gameweek_points(spark: SparkSession, root: str) -> DataFrame:
    """Per player and gameweek, figures from the last snapshot while it was current."""
    return analytics.player_gameweek_points(load_player_daily(_landed(spark, root)))


def rolling_form(spark: SparkSession, root: str) -> DataFrame:
    """Per player and gameweek, mean points over it and up to three earlier gameweeks."""
    return analytics.rolling_form(analytics.player_gameweek_points(load_player_daily(_landed(spark, root))))


def league_standings(spark: SparkSession, root: str) -> DataFrame:
    """League table per team from the finished matches of the newest fixture list."""
    return analytics.league_standings(_landed(spark, root).fixture_feed)


def fixture_difficulty_next5(spark: SparkSession, root: str) -> DataFrame:
    """Per team, mean difficulty of its next five unplayed matches."""
    return analytics.fixture_difficulty_next(_landed(spark, root).fixture_feed, 5)


def fixture_player_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per finished match, one row per listed player statistic and side."""
    return analytics.fixture_player_stats(_landed(spark, root).fixture_feed)


# Tracked managers

def _final_payloads(t: Landed) -> DataFrame:
    return managers.final_pick_payloads(t.manager_picks, t.gameweek_feed)


def _distinct_transfers(t: Landed) -> DataFrame:
    return managers.distinct_transfers(normalize.manager_transfers_daily(t.manager_transfers))


def _history_final(t: Landed) -> DataFrame:
    return managers.gw_history_final_merge(normalize.manager_gw_history_daily(t.manager_history))


def tracked_ownership(spark: SparkSession, root: str) -> DataFrame:
    """Per gameweek and player: tracked managers owning, captaining, effective ownership."""
    return managers.tracked_ownership(_final_payloads(_landed(spark, root)))


def chip_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per gameweek and chip: tracked managers who played it and their share."""
    return managers.chip_usage(_final_payloads(_landed(spark, root)))


def captain_returns(spark: SparkSession, root: str) -> DataFrame:
    """Per manager and gameweek: captain, multiplier and the points the captaincy brought."""
    t = _landed(spark, root)
    points = analytics.player_gameweek_points(load_player_daily(t))
    return managers.captain_returns(_final_payloads(t), points)


def ownership_gap(spark: SparkSession, root: str) -> DataFrame:
    """Tracked managers' ownership against game-wide ownership per gameweek and player."""
    t = _landed(spark, root)
    points = analytics.player_gameweek_points(load_player_daily(t), extra=("selected_by_percent",))
    return managers.ownership_gap(managers.tracked_ownership(_final_payloads(t)), points)


def approx_distinct_owners(spark: SparkSession, root: str) -> DataFrame:
    """Per player, the estimated number of distinct managers who ever picked it."""
    return managers.approx_distinct_owners(_landed(spark, root).manager_picks)


def transfer_log_distinct_merge(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct transfer merged from logs resent every day."""
    daily = normalize.manager_transfers_daily(_landed(spark, root).manager_transfers)
    merged = _merged_by_day(spark, daily, "distinct-transfers",
                            lambda table, rows: managers.distinct_transfers(rows, table))
    return managers.transfer_log_distinct_merge(merged)


def transfer_activity_by_gameweek(spark: SparkSession, root: str) -> DataFrame:
    """Per gameweek and player: distinct transfers in and out, and net."""
    return managers.transfer_activity_by_gameweek(_distinct_transfers(_landed(spark, root)))


def heavy_hitter_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Players bought in at least 1% of distinct transfers, with counts."""
    return managers.heavy_hitter_transfers(_distinct_transfers(_landed(spark, root)))


def transfer_cost_check(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct transfer's buying price against the feed price just before it."""
    t = _landed(spark, root)
    return managers.transfer_cost_check(_distinct_transfers(t), t.listed("player_feed"))


def gw_history_final_merge(spark: SparkSession, root: str) -> DataFrame:
    """One row per manager and gameweek with the newest figures sent."""
    daily = normalize.manager_gw_history_daily(_landed(spark, root).manager_history)
    return _merged_by_day(spark, daily, "gameweek-history",
                          lambda table, rows: managers.gw_history_final_merge(rows, table))


def manager_league_table(spark: SparkSession, root: str) -> DataFrame:
    """Per gameweek, each tracked manager's rank by season points."""
    return managers.manager_league_table(_history_final(_landed(spark, root)))


def manager_rank_movement(spark: SparkSession, root: str) -> DataFrame:
    """Per manager and gameweek, overall rank and its move since the previous one."""
    return managers.manager_rank_movement(_history_final(_landed(spark, root)))


def manager_season_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per manager: gameweeks, points, transfer costs, bench points, best gameweek."""
    return managers.manager_season_summary(_history_final(_landed(spark, root)))


# Season reviews

def transfer_payoff(spark: SparkSession, root: str) -> DataFrame:
    """Per transfer, the points it brought while it lasted against those of the player sold."""
    t = _landed(spark, root)
    return season.transfer_payoff(t.squad_transfers, t.squad_picks, analytics.player_gameweek_points(load_player_daily(t)))


def rival_differentials(spark: SparkSession, root: str) -> DataFrame:
    """Per tracked manager, the manager directly above, the gap, and the players only one owns."""
    t = _landed(spark, root)
    return season.rival_differentials(_history_final(t), normalize.manager_picks_current(t.manager_picks, t.gameweek_feed))


def transfer_pressure_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How prices moved after each tenth of transfer pressure."""
    return season.transfer_pressure_backtest(load_silver_player_daily(_landed(spark, root)))


def best_eleven_by_gameweek(spark: SparkSession, root: str) -> DataFrame:
    """Per gameweek, the legal eleven that would have scored the most points."""
    t = _landed(spark, root)
    points = analytics.player_gameweek_points(load_player_daily(t), extra=("element_type", "web_name"))
    return season.best_eleven_by_gameweek(points, t.position_types)


# Squads and teams

def squad_name_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """For every roster name that matches no player, the nearest player names and their ids."""
    t = _landed(spark, root)
    return squads.name_suggestions(gold.unmatched_squad_names(t.squad_roster, t.player_feed), t.player_feed)


def squad_place_chains(spark: SparkSession, root: str) -> DataFrame:
    """For each squad place that a manager changed, who replaced whom through the season."""
    t = _landed(spark, root)
    return squads.squad_place_chains(t.squad_transfers, t.squad_picks)


def players_owned_together(spark: SparkSession, root: str) -> DataFrame:
    """All groups of players that at least four tracked managers own together in the newest gameweek."""
    t = _landed(spark, root)
    return squads.players_owned_together(normalize.manager_picks_current(t.manager_picks, t.gameweek_feed))


def owners_last_28_days(spark: SparkSession, root: str) -> DataFrame:
    """Per day and player, about how many managers had the player in the 28 days up to it.

    One summary per day and player is stored; every period is answered from these alone.
    """
    t, store = _landed(spark, root), fresh_dir(spark, "owner-sketches")
    storage.write_snapshot(squads.daily_owner_sketches(t.manager_picks), store)
    return squads.owners_over_days(spark.read.parquet(store), t.manager_picks.select("snapshot_date"))


def best_transfer_by_manager(spark: SparkSession, root: str) -> DataFrame:
    """For every tracked manager, the one affordable transfer that would improve the squad's form most."""
    t = _landed(spark, root)
    return squads.best_transfers(normalize.manager_picks_current(t.manager_picks, t.gameweek_feed), t.manager_picks,
                                 load_player_daily(t))


def player_state_at_deadline(spark: SparkSession, root: str) -> DataFrame:
    """What managers could know of every player when each gameweek's deadline passed."""
    t = _landed(spark, root)
    return season.player_state_at_deadline(t.listed("player_feed"), t.gameweek_feed)


def team_strength(spark: SparkSession, root: str) -> DataFrame:
    """Attack and defence strength of every team, estimated from all results so far."""
    return strength.team_strength(_landed(spark, root).fixture_feed)


# Data quality

def feed_field_drift(spark: SparkSession, root: str) -> DataFrame:
    """Every field of the landed JSON payloads: when it came or went, and its types."""
    return quality.feed_field_drift(_landed(spark, root).bootstrap_payloads)


def snapshot_inventory(spark: SparkSession, root: str, as_of: str = "2025-11-15") -> DataFrame:
    """Per landed table: rows, days, runs, oldest and newest day, freshness."""
    t = _landed(spark, root)
    return quality.snapshot_inventory({name: getattr(t, name) for name in quality.INVENTORY_TABLES}, as_of)


def payload_validation(spark: SparkSession, root: str) -> DataFrame:
    """Verdict per manager profile request; unusable requests go to a quarantine table."""
    verdicts, quarantine = quality.payload_verdicts(_landed(spark, root).entry_payloads)
    quarantine.write.mode("errorifexists").parquet(f"{fresh_dir(spark, 'entry-quarantine')}/entry_payloads")
    return verdicts


def player_feed_validation(spark: SparkSession, root: str) -> DataFrame:
    """Findings per player feed row, written to a quarantine table; clean rows are written on."""
    t = _landed(spark, root)
    findings = quality.player_feed_findings(t.player_feed, t.team_feed, t.position_types)
    out = fresh_dir(spark, "player-feed-checks")
    findings.write.parquet(f"{out}/quarantine")
    kept = spark.read.parquet(f"{out}/quarantine")
    quality.rows_without_findings(t.player_feed, kept).write.parquet(f"{out}/clean")
    return kept


# Keyed player tables

def player_dimension_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 player dimension: one version per stretch of unchanged attributes."""
    players = load_player_daily(_landed(spark, root)).select("id", "snapshot_date", *dimensions.SCD2_ATTRS)
    return _merged_by_day(spark, players, "player-dimension", dimensions.merge_player_dimension, in_order=True)


def current_player_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One current-state row per player, newest day winning."""
    rows = silver.silver_base(load_player_daily(_landed(spark, root))).select(
        "player_id", "snapshot_date", *dimensions.STATE_VALUES)
    return _merged_by_day(spark, rows, "player-state", dimensions.upsert_player_state)


# Stores, archive and whole runs

SNAPSHOT_CORE_COLUMNS = ("snapshot_date", "snapshot_ts", "landed_at", "id", "code", "web_name", "team",
                         "element_type", "status", "news", "now_cost", "selected_by_percent",
                         "transfers_in_event", "transfers_out_event", "total_points", "event_points",
                         "form", "minutes", "photo")


def snapshot_overwrite_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Write every player feed run in run order into a fresh store; return what it holds."""
    t = _landed(spark, root)
    store = f"{fresh_dir(spark, 'player-feed-store')}/player_feed"
    storage.write_runs_in_order(t.player_feed, store)
    return spark.read.parquet(store).select(*SNAPSHOT_CORE_COLUMNS)


def stringify_complex_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Bronze fixture and gameweek tables with lists and structs as JSON text."""
    from daybook.functions.nested import stringify_complex

    t = _landed(spark, root)
    ns = _fresh_namespace(spark, "bronze")
    catalog.save_table(stringify_complex(normalize.fixtures_daily(t.fixture_feed)), ns, "bronze_fixtures")
    catalog.save_table(stringify_complex(normalize.gameweeks_daily(t.gameweek_feed)), ns,
                       "bronze_events_daily")
    return spark.table(f"`{ns}`.bronze_fixtures")


def raw_archive_replay(spark: SparkSession, root: str) -> DataFrame:
    """Archive each day's bootstrap document, then rebuild the player table from the archive."""
    t = _landed(spark, root)
    path = f"{fresh_dir(spark, 'raw-archive')}/bootstrap"
    archive.write_archive(
        archive.bootstrap_documents(t.listed("player_feed"), t.team_feed, t.position_types, t.gameweek_feed), path)
    replayed = archive.replay_tables(archive.read_archive(spark, path))
    return normalize.player_daily(replayed["player_feed"], replayed["team_feed"],
                                  replayed["position_types"], replayed["gameweek_feed"])


def raw_payload_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every landed JSON body once, then list what reads back for every request."""
    t, path = _landed(spark, root), fresh_dir(spark, "payload-bodies")
    bodies.archive_bodies(bodies.request_bodies("bootstrap", t.bootstrap_payloads)
                          .unionByName(bodies.request_bodies("entry", t.entry_payloads)), path)
    return bodies.archive_inventory(spark, path)


def payload_player_days(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the main payload from its JSON; players by day with all fields that no schema names, as JSON."""
    from pyspark.sql import functions as F

    store = fresh_dir(spark, "payload-snapshots")
    warehouse.ingest_payloads(spark, _landed(spark, root).bootstrap_payloads, store)
    players = storage.read_snapshots(spark, f"{store}/player_daily")
    return players.select("snapshot_date", "snapshot_ts", F.col("id").alias("player_id"), "web_name", "team_name", "position",
                          "price_m", "starts_per_90", "current_gw", F.to_json("extra").alias("other_fields"))


def daily_snapshot_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every landed day into eight fresh snapshot stores; report what was written."""
    _landed(spark, root)
    return warehouse.ingest(spark, root, fresh_dir(spark, "snapshots"))


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Ingest all days, then rebuild bronze, silver and gold in a fresh namespace."""
    t = _landed(spark, root)
    store = fresh_dir(spark, "snapshots")
    warehouse.ingest(spark, root, store)
    ns = _fresh_namespace(spark, "warehouse")
    return warehouse.refresh(spark, store, ns, t.squad_roster)


def incremental_silver_refresh(spark: SparkSession, root: str, cutoff: str = "2025-10-15") -> DataFrame:
    """Build silver up to ``cutoff``, then add the later days without rewriting earlier ones."""
    from pyspark.sql import functions as F

    work = fresh_dir(spark, "silver")
    store, context = f"{work}/silver_player_daily", VersionedTable(spark, f"{work}/trend_context")
    players, later = load_player_daily(_landed(spark, root)), F.col("snapshot_date") > cutoff
    storage.write_snapshot(silver.silver_player_daily(players.where(~later)), store)
    context.commit(silver.trend_context(spark.read.parquet(store)), 0)
    storage.write_snapshot(silver.extend_silver(context.read(0), players.where(later)), store)
    # Ready for the next days.
    context.commit(silver.trend_context(spark.read.parquet(store).where(later), context.read(0)), 1)
    return spark.read.parquet(store).select(*silver.SILVER_COLUMNS)


def _fresh_namespace(spark: SparkSession, purpose: str) -> str:
    import uuid

    name = f"daybook_{purpose}_{uuid.uuid4().hex[:12]}"
    catalog.ensure_namespace(spark, name, fresh_dir(spark, f"namespace-{purpose}"))
    return name


def player_momentum(spark: SparkSession, root: str) -> DataFrame:
    """Store the player history by player, then follow ownership rises and price peaks in it."""
    ns = _fresh_namespace(spark, "players")
    history = catalog.save_by_key(silver.silver_base(load_player_daily(_landed(spark, root))), ns,
                                  "player_history", "player_id", "snapshot_date")
    return analytics.player_momentum(silver.with_player_trends(spark.table(history)))


def regular_movers(spark: SparkSession, root: str, min_minutes: int = 900) -> DataFrame:
    """Latest-day movers among regular players, by the warehouse's SQL function for any limit of minutes."""
    t, ns = _landed(spark, root), _fresh_namespace(spark, "reports")
    catalog.save_table(load_silver_player_daily(t), ns, "silver_player_daily", partition_by="snapshot_date")
    catalog.save_table(t.squad_roster.select("web_name", "role"), ns, "gold_my_squad")
    warehouse.publish_reports(spark, ns)
    return catalog.call_function(spark, ns, f"movers(min_minutes => {int(min_minutes)})")


def transfer_flow_rank(spark: SparkSession, root: str) -> DataFrame:
    """Stationary score of players over the graph of players sold for players bought."""
    return managers.transfer_flow_rank(_distinct_transfers(_landed(spark, root)))


def player_similarity(spark: SparkSession, root: str) -> DataFrame:
    """For each regular player on the newest day, the five most similar by per-90 profile."""
    return analytics.player_similarity(load_player_daily(_landed(spark, root)))


def player_style_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Playing-style clusters of regular players by k-means on per-90 profiles."""
    return analytics.player_style_clusters(load_player_daily(_landed(spark, root)))


def manager_squad_replay(spark: SparkSession, root: str) -> DataFrame:
    """Squads replayed from first picks and transfers, and where they differ from sent squads."""
    t = _landed(spark, root)
    return managers.manager_squad_replay(_final_payloads(t), _distinct_transfers(t))


def price_change_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Predicted next-day price move per player, with held-out scores."""
    return forecasts.price_change_forecast(load_silver_player_daily(_landed(spark, root)))


def points_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Predicted next-gameweek points per player, with held-out error."""
    t = _landed(spark, root)
    players = load_player_daily(t)
    return forecasts.points_forecast(players, analytics.player_gameweek_points(players), t.fixture_feed)
