"""Hand-worked cases for the operators, on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F
from daybook.functions.numeric import parse_decimal
from daybook.operators.lookups import lookup
from daybook.operators.runs import first_flagged, latest_run_per_day
from daybook.plans import gold, silver

D = dt.date


def _silver_base(spark, rows):
    schema = ("snapshot_date date, player_id bigint, ownership_pct double, price_m double, "
              "total_points bigint")
    base = spark.createDataFrame(rows, schema)
    for name, _ in silver.SILVER_BASE:
        if name not in base.columns:
            base = base.withColumn(name, F.lit(None).cast("string" if name in ("web_name", "team_short", "team_name", "position", "status", "news") else "double"))
    return base.select(*[name for name, _ in silver.SILVER_BASE])


def test_trends_across_a_missing_day_and_a_null(spark):
    # One made-up player; 4 January is missing and ownership is null on the 5th.
    rows = [(D(2024, 1, 1), 1, 10.0, 5.0, 0), (D(2024, 1, 2), 1, 10.5, 5.0, -1),
            (D(2024, 1, 3), 1, 11.0, 5.5, 11), (D(2024, 1, 5), 1, None, 5.5, 11),
            (D(2024, 1, 6), 1, 12.0, 5.5, 22), (D(2024, 1, 7), 1, 12.5, 6.0, 24),
            (D(2024, 1, 8), 1, 13.0, 6.0, 30), (D(2024, 1, 9), 1, 14.0, 5.5, 33)]
    out = silver.with_player_trends(_silver_base(spark, rows)).orderBy("snapshot_date").collect()

    def r(x):
        return None if x is None else round(x, 6)
    got = [(r(o.ownership_pct_prev), r(o.ownership_chg_1d), r(o.ownership_chg_3d), r(o.ownership_chg_7d),
            r(o.price_chg_1d), r(o.price_chg_since_start), r(o.points_per_million)) for o in out]
    assert got == [
        (None, None, None, None, None, 0.0, None),
        (10.0, 0.5, None, None, 0.0, 0.0, None),
        (10.5, 0.5, None, None, 0.5, 0.5, 2.0),
        (11.0, None, None, None, 0.0, 0.5, 2.0),
        (None, None, 1.5, None, 0.0, 0.5, 4.0),
        (12.0, 0.5, 1.5, None, 0.5, 1.0, 4.0),
        (12.5, 0.5, None, None, 0.0, 1.0, 5.0),
        (13.0, 1.0, 2.0, 4.0, -0.5, 0.5, 6.0),
    ]


def _views_input(spark):
    # Made-up players over two days; names with accents and case differences.
    rows = [
        (1, 2, "Ødegaard", 20.0, 40000, 900), (2, 2, "Silva", 5.0, 1000, 180),
        (3, 2, "Silva", 1.0, 0, 179), (4, 1, "Novak", 2.0, 0, 90), (4, 2, "Nova", 2.5, -50000, 90),
        (5, 2, "Zero", 0.0, 10, 1), (6, 2, "Idle", 1.0, 5, 0), (7, 1, "Gone", 9.0, 9, 900),
        (8, 2, None, 4.0, 100000, 200), (9, 2, "Groß", 1.0, 50000, 270),
    ]
    df = spark.createDataFrame(
        [(D(2024, 1, day), pid, name, own, net, mins) for pid, day, name, own, net, mins in rows],
        "snapshot_date date, player_id bigint, web_name string, ownership_pct double, "
        "net_transfers_event bigint, minutes bigint")
    for name in silver.SILVER_COLUMNS:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast("double"))
    roster = spark.createDataFrame([("Ødegaard", "XI"), ("Silva", "Bench"), ("Gross", "XI")],
                                   "web_name string, role string")
    return df.select(*silver.SILVER_COLUMNS), roster


def test_three_views(spark):
    df, roster = _views_input(spark)
    movers = {(r.web_name, r.transfer_pressure) for r in gold.gold_movers(df, roster).collect()}
    assert movers == {("Nova", -0.2), ("Zero", None), (None, 0.25), ("Groß", 0.5)}
    squad = sorted((r.role, r.web_name, r.player_id) for r in gold.gold_squad_latest(df, roster).collect())
    assert squad == [("Bench", "Silva", 2), ("Bench", "Silva", 3), ("XI", "Ødegaard", 1)]
    value = {r.web_name for r in gold.gold_value_vs_ownership(df).collect()}
    assert value == {"Ødegaard", "Silva", None, "Groß"}


def test_transfer_log_repeats_and_dedupe(spark):
    # Made-up feed and transfer rows: a renamed player, a transfer seen on two days, an unknown id.
    feed = spark.createDataFrame(
        [(D(2024, 1, 1), dt.datetime(2024, 1, 1, 6), 1, "Ødegaard"), (D(2024, 1, 1), dt.datetime(2024, 1, 1, 6), 4, "Novak"),
         (D(2024, 1, 2), dt.datetime(2024, 1, 2, 6), 1, "Ødegaard"), (D(2024, 1, 2), dt.datetime(2024, 1, 2, 6), 4, "Nova"),
         (D(2024, 1, 2), dt.datetime(2024, 1, 2, 6), 2, "Silva")],
        "snapshot_date date, snapshot_ts timestamp, id bigint, web_name string")
    log = spark.createDataFrame(
        [("e", 2, 4, 1, 5.0, 6.0, dt.datetime(2024, 1, 1, 6)),
         ("e", 2, 4, 1, 5.0, 6.0, dt.datetime(2024, 1, 2, 6)),
         ("e", 3, 99, 2, 4.0, 4.5, dt.datetime(2024, 1, 2, 6))],
        "entry_id string, gameweek bigint, player_in_id bigint, player_out_id bigint, price_in double, "
        "price_out double, snapshot_ts timestamp").withColumn("transferred_at", F.col("snapshot_ts"))
    full = [(r.gameweek, r.sold, r.bought) for r in gold.gold_transfer_log(log, feed).collect()]
    assert full[0] == (3, "Silva", None)
    assert sorted(full[1:]) == [(2, "Ødegaard", "Nova")] * 2 + [(2, "Ødegaard", "Novak")] * 2
    deduped = [(r.gameweek, r.sold, r.bought) for r in gold.gold_transfer_log_deduped(log, feed).collect()]
    assert deduped == [(3, "Silva", None), (2, "Ødegaard", "Nova")]


def test_parse_decimal_text(spark):
    df = spark.createDataFrame([(s,) for s in ["1.5", "1e3", "", "n/a", "NaN", "1d", "-", None, "-0.5", " 2"]], "t string")
    assert [r[0] for r in df.select(parse_decimal("t")).collect()] == [1.5, 1000.0, None, None, None, None, None, None, -0.5, None]
    assert spark.range(1).select(parse_decimal(F.lit("-1e999"))).first()[0] is None


def test_first_flagged_in_list_order(spark):
    gw = spark.createDataFrame([(1, 0, 1, None), (1, 1, 3, True), (1, 2, 2, True), (2, 0, 1, False)],
                               "day int, seq int, id int, is_current boolean")
    got = {r.day: r.id for r in first_flagged(gw, ["day"], "is_current").collect()}
    assert got == {1: 3}


def test_lookup_takes_later_entry_and_adds_no_rows(spark):
    players = spark.createDataFrame([(1, 10, 1), (1, 11, 2), (2, 12, 1), (2, 13, 9)], "day int, pid int, team int")
    teams = spark.createDataFrame([(1, 0, 1, "Old"), (2, 0, 1, "New"), (1, 1, 2, "A"), (1, 2, 2, "B")],
                                  "day int, seq int, id int, name string")
    out = lookup(players, teams, {"day": "day", "team": "id"}, {"name": "team_name"})
    assert sorted(tuple(r) for r in out.collect()) == [(1, 10, 1, "Old"), (1, 11, 2, "B"), (2, 12, 1, "New"), (2, 13, 9, None)]


def test_latest_run_replaces_earlier_run(spark):
    rows = [(D(2024, 1, 1), dt.datetime(2024, 1, 1, 6), "a"), (D(2024, 1, 1), dt.datetime(2024, 1, 1, 18), "b"),
            (D(2024, 1, 2), dt.datetime(2024, 1, 2, 6), "c")]
    df = spark.createDataFrame(rows, "snapshot_date date, snapshot_ts timestamp, v string")
    assert sorted(r.v for r in latest_run_per_day(df).collect()) == ["b", "c"]


def test_combining_copies_first_gives_the_same_players(spark, data_dir):
    from daybook.plans.normalize import player_daily
    from daybook.sources.landed import Landed
    from tests.compare import spark_rows
    for folder in ("sf0.01", "odd"):
        t = Landed(spark, f"{data_dir}/{folder}")
        args = (t.listed("player_feed"), t.team_feed, t.position_types, t.gameweek_feed)
        one = player_daily(*args)
        two = player_daily(*args, combine_copies=True)
        assert two.columns == one.columns
        assert sorted(spark_rows(two)) == sorted(spark_rows(one))


def test_roster_and_known_names(spark):
    # Made-up squad rows for the test.
    squad = gold.roster(spark, [("Player A", "XI"), ("Player B", "Bench")])
    assert squad.columns == ["web_name", "role"] and squad.count() == 2
    # Made-up feed rows, a name repeated and a null name.
    feed = spark.createDataFrame([("b",), ("a",), ("b",), (None,)], "web_name string")
    assert [r[0] for r in gold.known_names(feed).collect()] == ["a", "b"]


def test_iso_instants(spark):
    texts = ["2025-08-16T23:33:08Z", "2025-08-16T23:33:08.123456Z", "2025-08-16", "soon", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(silver.iso_instant(F.col("t"))).collect()]
    assert got == [dt.datetime(2025, 8, 16, 23, 33, 8), dt.datetime(2025, 8, 16, 23, 33, 8, 123456), None, None, None]


def test_name_checks(spark):
    from daybook.functions.text import is_untrimmed, texts_not_nfc
    # Made-up names: plain, trailing space, composed and decomposed accents.
    names = ["Saka", "Saka ", "Ødegaard", "Müller", "Müller"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(is_untrimmed(F.col("n"))).collect()] == [False, True, False, False, False]
    assert [r[0] for r in texts_not_nfc(df.unionAll(df), "n").collect()] == [names[3]]


def test_graph_scores_pass_no_table_through_the_driver(spark, monkeypatch):
    from daybook.operators.graph import stationary_scores
    edges = spark.createDataFrame([(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (4, 1, 2.0)], "src bigint, dst bigint, weight double")
    plans, frame = [], type(edges)
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or checkpoint(df))
    scores = dict(map(tuple, stationary_scores(edges).collect()))
    assert len(plans) > 4 and not any("Broadcast" in plan for plan in plans)
    start = 0.15 / 4 + 0.85 * scores[3] / 4
    want = {1: start + 0.85 * (scores[2] / 2 + scores[4]), 2: start + 0.85 * scores[1], 3: start + 0.85 * scores[2] / 2, 4: start}
    assert all(abs(scores[node] - score) < 1e-6 for node, score in want.items()) and abs(sum(scores.values()) - 1) < 1e-6
