"""Squad analyses and team strength against DuckDB, brute force and their own definitions."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from daybook import jobs
from daybook.plans import season
from daybook.sources.landed import Landed


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_suggestions(wrong, players):
    ids = defaultdict(set)
    for name, number in players:
        ids[name].add(number)
    for name in wrong - set(ids):
        found = {other: edits(name.lower(), other.lower()) for other in ids}
        least = min(found.values())
        yield from ((name, other, n, tuple(sorted(ids[other]))) for other, n in found.items() if n == least <= 2)


def test_every_transfer_is_in_one_chain(spark, folder):
    found = jobs.squad_place_chains(spark, folder).collect()
    links = Counter((r["entry_id"], event, sold, bought) for r in found
                    for event, sold, bought in zip(r["events"], r["players"], r["players"][1:]))
    t = Landed(spark, folder)
    hits = {tuple(r) for r in t.squad_picks.where("active_chip = 'freehit'").select("entry_id", "event").collect()}
    log = t.squad_transfers.select("entry_id", "event", "element_out", "element_in", "time").distinct().collect()
    assert links == Counter(tuple(r[:4]) for r in log if tuple(r[:2]) not in hits and r["time"][:2] == "20") and links


def test_players_owned_together(spark, folder):
    t = Landed(spark, folder)
    found = {tuple(r["players"]): (r["owners"], r["share"]) for r in jobs.players_owned_together(spark, folder).collect()}
    picks = jobs.manager_picks_current(spark, folder).where("element IS NOT NULL").collect()
    newest, latest, owned = max(r["event"] for r in picks), {}, defaultdict(set)
    for r in (r for r in picks if r["event"] == newest):
        latest[r["entry_id"]] = max(latest.get(r["entry_id"], r["snapshot_ts"]), r["snapshot_ts"])
        owned[r["entry_id"], r["snapshot_ts"]].add(r["element"])
    teams = [owned[key] for key in latest.items()]
    # Every set that enough squads share lies in what some such squads have in common.
    level, want = [frozenset([p]) for p in set().union(*teams)], {}
    while level:
        level = [s for s in level if sum(s <= team for team in teams) >= 4]
        want |= {tuple(sorted(s)): sum(s <= team for team in teams) for s in level if len(s) > 1}
        level = list({a | b for a, b in itertools.combinations(level, 2) if len(a | b) == len(a) + 1})
    assert found == {players: (n, n / len(teams)) for players, n in want.items()}


def test_owners_over_days_stay_within_their_error(spark, folder):
    picks = Landed(spark, folder).manager_picks.collect()
    owners, days = defaultdict(set), sorted({r["snapshot_date"] for r in picks})
    for r in picks:
        for pick in r["picks"] or []:
            if pick and pick["element"] is not None:
                for day in days:
                    if 0 <= (day - r["snapshot_date"]).days < 28:
                        owners[day, pick["element"]].add(r["entry_id"])
    found = {(r["snapshot_date"], r["element"]): r["approx_owners"] for r in jobs.owners_last_28_days(spark, folder).collect()}
    assert found.keys() == owners.keys()
    assert all(abs(found[key] - len(owners[key])) <= max(3, len(owners[key]) / 10) for key in owners)


def test_player_state_at_deadline(spark, root):
    t = Landed(spark, root)
    feed = t.player_feed.select("snapshot_ts", "id", "now_cost", "web_name").collect()
    runs = defaultdict(dict)
    for r in feed:
        runs[r["snapshot_ts"]].setdefault(r["id"], set()).add((r["now_cost"] / 10, r["web_name"]))
    newest = t.gameweek_feed.selectExpr("max(snapshot_ts)").first()[0]
    deadlines = {r["id"]: r["deadline_time"] for r in t.gameweek_feed.collect() if r["snapshot_ts"] == newest}
    want = {(gw, player): (max(x for x in runs if x <= at), values) for gw, at in deadlines.items() if runs and min(runs) <= at <= max(runs)
            for player, values in runs[max(x for x in runs if x <= at)].items()}
    found = jobs.player_state_at_deadline(spark, root).collect()
    assert len(found) == len(want) > 0
    for r in found:
        ts, values = want[r["gameweek"], r["player_id"]]
        assert r["as_of_ts"] == ts and (r["price_m"], r["web_name"]) in values


def test_team_strength_is_the_minimum(spark, folder):
    """At the minimum no factor's slope is left; the loss is convex, so there is only one such point."""
    t = Landed(spark, folder)
    newest = t.fixture_feed.selectExpr("max(snapshot_ts)").first()[0]
    played = [r for r in t.fixture_feed.collect() if r["snapshot_ts"] == newest and r["finished"]
              and r["team_h_score"] is not None and r["team_a_score"] is not None]
    found = {r["team_id"]: r for r in jobs.team_strength(spark, folder).collect()}
    matches = Counter(team for r in played for team in (r["team_h"], r["team_a"]))
    assert {team: r["matches"] for team, r in found.items()} == matches and found
    home = np.array([r["team_h_score"] for r in played]), np.array([found[r["team_h"]]["attack"] * found[r["team_a"]]["concede"] for r in played])
    away = np.array([r["team_a_score"] for r in played]), np.array([found[r["team_a"]]["attack"] * found[r["team_h"]]["concede"] for r in played])
    edge = 0.0                     # the two common factors follow from the others
    for _ in range(200):
        base = (home[0].sum() + away[0].sum()) / (np.exp(edge) * home[1].sum() + away[1].sum())
        edge += 0.01 * (home[0].sum() - base * np.exp(edge) * home[1].sum() - edge)
    slopes = defaultdict(float)
    for r, h, a in zip(played, home[1] * base * np.exp(edge), away[1] * base):
        slopes["attack", r["team_h"]] += h - r["team_h_score"]
        slopes["concede", r["team_a"]] += h - r["team_h_score"]
        slopes["attack", r["team_a"]] += a - r["team_a_score"]
        slopes["concede", r["team_h"]] += a - r["team_a_score"]
    assert max(abs(slope + np.log(found[team][side])) for (side, team), slope in slopes.items()) < 1e-3
