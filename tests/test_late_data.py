"""Runs that land in parts, late, or again."""

from __future__ import annotations

from pyspark.sql import functions as F

from daybook.plans import analytics, normalize
from daybook.session import fresh_dir
from daybook.sources.landed import Landed
from daybook.streaming import feeds

DAYS = ["2025-08-20", "2025-08-21", "2025-08-22", "2025-08-23"]


def test_alerts_of_runs_split_over_many_files_and_a_late_day(spark, root):
    t = Landed(spark, root)
    rows = t.player_feed.where(F.col("snapshot_date").isin(DAYS))
    landing, work = fresh_dir(spark, "test-landing"), fresh_dir(spark, "test-alerts")
    # More files than a micro-batch takes; the third day lands last.
    rows.where(F.col("snapshot_date") != DAYS[2]).repartition(40).write.parquet(f"{landing}/a")
    feeds.price_change_alerts(spark, landing, work)
    rows.where(F.col("snapshot_date") == DAYS[2]).repartition(20).write.parquet(f"{landing}/b")
    found = feeds.price_change_alerts(spark, landing, work)
    players = normalize.player_daily(t.listed("player_feed"), t.team_feed, t.position_types, t.gameweek_feed)
    cost = t.player_feed.select(F.col("id"), "snapshot_date", "snapshot_ts", "now_cost", "web_name").distinct()
    wanted = analytics.price_change_events(cost.join(players.select("id", "snapshot_date", "snapshot_ts"),
                                                     ["id", "snapshot_date", "snapshot_ts"], "left_semi")
                                           .where(F.col("snapshot_date").isin(DAYS)))
    columns = ["snapshot_date", "player_id", "previous_date", "old_price_m", "new_price_m"]
    assert found.count() > 0
    assert sorted(map(tuple, found.select(columns).collect())) == sorted(map(tuple, wanted.select(columns).distinct().collect()))
