"""Player, team, gameweek and fixture analyses against independent DuckDB statements."""

import pytest

from daybook import jobs
from daybook.plans import analytics as a
from tests.compare import assert_same

CASES = [
    ("price_change_events", a.PRICE_CHANGE_EVENTS_SQL),
    ("status_change_log", a.STATUS_CHANGE_LOG_SQL),
    ("fixture_reschedule_log", a.FIXTURE_RESCHEDULE_LOG_SQL),
    ("gameweek_deadline_changes", a.GAMEWEEK_DEADLINE_CHANGES_SQL),
    ("team_rename_log", a.TEAM_RENAME_LOG_SQL),
    ("daily_market_summary", a.DAILY_MARKET_SUMMARY_SQL),
    ("position_price_distribution", a.POSITION_PRICE_DISTRIBUTION_SQL),
    ("team_daily_summary", a.TEAM_DAILY_SUMMARY_SQL),
    ("top_movers_per_day", a.TOP_MOVERS_PER_DAY_SQL),
    ("ownership_calendar_change", a.OWNERSHIP_CALENDAR_CHANGE_SQL),
    ("player_gameweek_points", a.PLAYER_GAMEWEEK_POINTS_SQL),
    ("rolling_form", a.ROLLING_FORM_SQL),
    ("league_standings", a.LEAGUE_STANDINGS_SQL),
    ("fixture_difficulty_next5", a.FIXTURE_DIFFICULTY_NEXT5_SQL),
    ("fixture_player_stats", a.FIXTURE_PLAYER_STATS_SQL),
    ("player_similarity", a.PLAYER_SIMILARITY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, duck, name, sql):
    assert_same(getattr(jobs, name)(spark, root), duck, sql)


def test_trend_slope_matches_sql(spark, root, duck):
    from tests.compare import canon
    got = {r[0]: r for r in jobs.ownership_trend_slope(spark, root).collect()}
    want = {r[0]: r for r in duck.sql(a.OWNERSHIP_TREND_SLOPE_SQL).fetchall()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g[1] == w[1] and canon(g[4]) == canon(w[4])
        for i in (2, 3):
            assert (g[i] is None) == (w[i] is None)
            if w[i] is not None:
                assert abs(g[i] - w[i]) <= 1e-9 * max(1.0, abs(w[i]))


def test_quantiles_within_rank_error(spark, root, duck):
    import math
    got = {r["snapshot_date"]: r for r in jobs.approx_ownership_quantiles(spark, root).collect()}
    values = {}
    for d, v in duck.sql(f"SELECT snapshot_date, ownership_pct FROM ({a._SILVER}) WHERE ownership_pct IS NOT NULL").fetchall():
        values.setdefault(d, []).append(v)
    for d, r in got.items():
        vals = sorted(values.get(d, []))
        assert r["players"] == len(vals)
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            if not vals:
                assert r[col] is None
                continue
            target = math.ceil(p * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals) + 1e-9


def test_neighbours_exact_on_clustered_points(spark):
    """Made-up vectors: tight clumps, exact duplicates and a lone point, against brute force."""
    import itertools
    import math

    from daybook.operators.neighbours import top_k_cosine
    rows = []
    for i in range(60):
        base = [(1, 0, 0), (0, 1, 0), (1, 1, 1)][i % 3]
        rows.append((i, *[b + 0.001 * ((i * 7 + j) % 5) for j, b in enumerate(base)]))
    rows += [(100, 1.0, 0.0, 0.0), (101, 1.0, 0.0, 0.0), (102, 0.0, 0.0, 0.0), (103, 0.2, 0.9, 0.4)]
    df = spark.createDataFrame(rows, "id bigint, a double, b double, c double")
    got = sorted(tuple(r) for r in top_k_cosine(df, "id", ["a", "b", "c"], 3).collect())
    pts = {r[0]: r[1:] for r in rows if any(r[1:])}

    def cos(x, y):
        dot = sum(p * q for p, q in zip(x, y))
        return dot / (math.sqrt(sum(p * p for p in x)) * math.sqrt(sum(q * q for q in y)))
    want = []
    for i, x in pts.items():
        others = sorted(((cos(x, y), j) for j, y in pts.items() if j != i), key=lambda t: (-t[0], t[1]))
        want += [(i, r + 1, j, s) for r, (s, j) in enumerate(others[:3])]
    assert [g[:3] for g in got] == [w[:3] for w in sorted(want)]
    assert all(math.isclose(g[3], w[3], abs_tol=1e-12) for g, w in zip(got, sorted(want)))
    assert not list(itertools.islice((g for g in got if g[0] == 102), 1))


def test_neighbours_of_signed_vectors_and_of_a_crowd_of_equal_ones(spark):
    import numpy as np
    from daybook.operators.neighbours import top_k_cosine
    points = np.random.default_rng(3).normal(size=(150, 3))
    points[60:110] = points[60]
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], "id bigint, a double, b double, c double")
    got = {(r[0], r[1]): (r[2], r[3]) for r in top_k_cosine(df, "id", ["a", "b", "c"], 4).collect()}
    size = np.sqrt((points ** 2).sum(axis=1))
    alike = np.round(points @ points.T / np.outer(size, size), 12)
    np.fill_diagonal(alike, -2)
    for i, row in enumerate(alike):
        want = sorted(range(150), key=lambda j: (-row[j], j))[:4]
        assert [got[i, rank + 1][0] for rank in range(4)] == want
    assert len(got) == 600


def test_neighbours_stay_exact_where_few_are_compared_first(spark, monkeypatch):
    from daybook.operators import neighbours
    monkeypatch.setattr(neighbours, "_FIRST_COMPARED", 1)
    test_neighbours_exact_on_clustered_points(spark)


def test_style_clusters_are_a_lloyd_fixed_point(spark, root):
    import numpy as np
    from daybook.plans.normalize import player_daily
    from daybook.sources.landed import Landed
    t = Landed(spark, root)
    players = player_daily(t.listed("player_feed"), t.team_feed, t.position_types, t.gameweek_feed)
    got = {r["player_id"]: r["cluster"] for r in a.player_style_clusters(players).collect()}
    prof = {r[0]: list(r[1:]) for r in a.regular_profiles(players).collect()}
    assert set(got) == set(prof)
    ids = sorted(prof)
    x = np.array([prof[i] for i in ids], dtype=float)
    z = (x - x.mean(axis=0)) / np.where(x.std(axis=0, ddof=1) > 0, x.std(axis=0, ddof=1), 1)
    labels = np.array([got[i] for i in ids])
    centres = {c: z[labels == c].mean(axis=0) for c in set(labels)}
    for row, lab in zip(z, labels):
        best = min(centres, key=lambda c: np.sum((row - centres[c]) ** 2))
        assert np.sum((row - centres[lab]) ** 2) <= np.sum((row - centres[best]) ** 2) + 1e-9
