"""Tracked-manager analyses against independent DuckDB statements."""

import pytest
from pyspark.sql import functions as F

from daybook import jobs
from daybook.plans import managers as m
from tests.compare import assert_same, duck_rows, spark_rows

CASES = [
    ("tracked_ownership", m.TRACKED_OWNERSHIP_SQL),
    ("chip_usage", m.CHIP_USAGE_SQL),
    ("captain_returns", m.CAPTAIN_RETURNS_SQL),
    ("ownership_gap", m.OWNERSHIP_GAP_SQL),
    ("transfer_log_distinct_merge", m.TRANSFER_LOG_DISTINCT_MERGE_SQL),
    ("transfer_activity_by_gameweek", m.TRANSFER_ACTIVITY_BY_GAMEWEEK_SQL),
    ("transfer_cost_check", m.TRANSFER_COST_CHECK_SQL),
    ("gw_history_final_merge", m.GW_HISTORY_FINAL_MERGE_SQL),
    ("manager_league_table", m.MANAGER_LEAGUE_TABLE_SQL),
    ("manager_rank_movement", m.MANAGER_RANK_MOVEMENT_SQL),
    ("manager_season_summary", m.MANAGER_SEASON_SUMMARY_SQL),
    ("heavy_hitter_transfers", m.HEAVY_HITTER_TRANSFERS_EXACT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, duck, name, sql):
    assert_same(getattr(jobs, name)(spark, root), duck, sql)


def test_distinct_owners_within_error(spark, root, duck):
    _, exact = duck_rows(duck, m.APPROX_DISTINCT_OWNERS_EXACT_SQL)
    got = dict(spark_rows(jobs.approx_distinct_owners(spark, root)))
    assert set(got) == {e for e, _ in exact}
    for element, n in exact:
        bound = 0.05 * n if n >= 100 else 5
        assert abs(got[element] - n) <= bound


def test_flow_rank_is_the_fixed_point(spark, root, duck):
    import numpy as np
    got = dict(spark_rows(jobs.transfer_flow_rank(spark, root)))
    edges = duck.sql(f"SELECT element_out, element_in, count(*) FROM ({m.TRANSFER_LOG_DISTINCT_MERGE_SQL}) GROUP BY 1, 2").fetchall()
    ids = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    ix = {v: i for i, v in enumerate(ids)}
    w = np.zeros((len(ids), len(ids)))
    for u, v, c in edges:
        w[ix[u], ix[v]] += c
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(len(ids), 1 / len(ids))
    for _ in range(5000):
        nxt = 0.15 / len(ids) + 0.85 * (r @ p + r[out == 0].sum() / len(ids))
        done = np.abs(nxt - r).sum() < 1e-15
        r = nxt
        if done:
            break
    assert set(got) == set(ids)
    assert sum(abs(got[v] - r[ix[v]]) for v in ids) < 1e-6
    assert abs(sum(got.values()) - 1) < 1e-9


def test_competition_rank_on_small_rows(spark):
    from daybook.operators.ranking import competition_rank
    # Made-up points for the test, with ties and a null.
    rows = [(1, "a", 50), (1, "b", 70), (1, "c", 50), (1, "d", None), (1, "e", 40), (2, "a", 10)]
    df = spark.createDataFrame(rows, "event bigint, entry_id string, total_points bigint")
    got = {(r[0], r[1]): r[3] for r in competition_rank(df, ["event"], "total_points", "rk").collect()}
    assert got == {(1, "b"): 1, (1, "a"): 2, (1, "c"): 2, (1, "e"): 4, (1, "d"): 5, (2, "a"): 1}


def test_free_hit_lasts_one_gameweek(spark):
    # Made-up manager: a free hit in gameweek 2, the old squad with one transfer in gameweek 3.
    player = "element:bigint,position:bigint,multiplier:bigint,is_captain:boolean,is_vice_captain:boolean,element_type:bigint"
    squads = {1: ([1, 2], None), 2: ([8, 2], "freehit"), 3: ([1, 3], None)}
    payloads = spark.createDataFrame([("m", week, chip, [(p, i, 1, False, False, 1) for i, p in enumerate(squad)])
                                      for week, (squad, chip) in squads.items()],
                                     f"entry_id string, event bigint, active_chip string, picks array<struct<{player}>>")
    transfers = spark.createDataFrame([("m", 2, 8, 1), ("m", 3, 3, 2)],
                                      "entry_id string, event bigint, element_in bigint, element_out bigint")
    payloads = payloads.withColumn("snapshot_ts", F.current_timestamp())
    assert m.manager_squad_replay(payloads, transfers).collect() == []


def test_squad_replay_on_small_rows(spark):
    # Made-up manager: three-player squads, one transfer per gameweek, one sent squad wrong.
    payloads = spark.createDataFrame([
        ("m", 1, [(1, 1, 1, False, False, 1), (2, 2, 1, False, False, 1), (3, 3, 1, False, False, 1)]),
        ("m", 2, [(1, 1, 1, False, False, 1), (2, 2, 1, False, False, 1), (4, 3, 1, False, False, 1)]),
        ("m", 4, [(1, 1, 1, False, False, 1), (5, 2, 1, False, False, 1), (9, 3, 1, False, False, 1)]),
    ], "entry_id string, event bigint, picks array<struct<element:bigint,position:bigint,multiplier:bigint,"
       "is_captain:boolean,is_vice_captain:boolean,element_type:bigint>>")
    payloads = payloads.withColumn("snapshot_ts", F.current_timestamp()).withColumn("active_chip", F.lit(None).cast("string"))
    transfers = spark.createDataFrame([
        ("m", 2, 4, 3), ("m", 3, 5, 2), ("m", 4, 6, 4), ("m", 4, 7, 6),
    ], "entry_id string, event bigint, element_in bigint, element_out bigint")
    got = sorted(tuple(r) for r in m.manager_squad_replay(payloads, transfers).collect())
    # Replayed gameweek 4: {1, 5, 7} (6 bought and sold again); sent {1, 5, 9}.
    assert got == [("m", 4, 7, "missing"), ("m", 4, 9, "unexpected")]

