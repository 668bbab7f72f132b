"""Stores, archive, bronze text, incremental silver, ingest and refresh."""

import os

from pyspark.sql import functions as F

from daybook import jobs
from daybook.plans import normalize, silver
from daybook.sources.landed import Landed
from tests.compare import assert_same, spark_rows


def test_manager_entry_daily(spark, root, duck):
    assert_same(jobs.manager_entry_daily(spark, root), duck, normalize.MANAGER_ENTRY_DAILY_SQL)


def test_snapshot_overwrite_keeps_latest_run(spark, root, duck):
    cols = ", ".join(jobs.SNAPSHOT_CORE_COLUMNS)
    sql = f"SELECT {cols} FROM player_feed {normalize.LATEST_RUN}"
    assert_same(jobs.snapshot_overwrite_rerun(spark, root), duck, sql)


def test_bronze_text_parses_back(spark, root):
    fixtures = normalize.fixtures_daily(Landed(spark, root).fixture_feed)
    text = jobs.stringify_complex_bronze(spark, root)
    assert dict(text.dtypes)["stats"] == "string"
    stats_type = fixtures.schema["stats"].dataType
    back = text.withColumn("stats", F.from_json("stats", stats_type))
    assert sorted(spark_rows(back)) == sorted(spark_rows(fixtures))
    assert text.where("stats = '[]'").count() > 0
    assert text.where("stats LIKE '% %'").count() == 0


def test_archive_replay_equals_player_daily(spark, root, duck):
    cols = [c for c in normalize.PLAYER_COLUMNS if c != "snapshot_ts"]
    sql = (f"SELECT snapshot_date, snapshot_date::TIMESTAMPTZ AS snapshot_ts, {', '.join(cols[1:])} "
           f"FROM ({normalize.PLAYER_DAILY_SQL})")
    assert_same(jobs.raw_archive_replay(spark, root), duck, sql)


def test_silver_extended_twice_equals_rebuild(spark, root):
    players = jobs.player_daily(spark, root).where("id < 40").cache()
    day, whole = F.col("snapshot_date"), silver.silver_player_daily(players)
    cuts = ["2025-08-01", "2025-08-20", "2025-09-20", "2025-12-01"]     # the first part is empty
    context, rows = silver.trend_context(whole.where(day < cuts[0])), []
    for start, end in zip(cuts, cuts[1:]):
        new = silver.extend_silver(context, players.where((day >= start) & (day < end))).checkpoint()
        context = silver.trend_context(new, context).checkpoint()
        rows += spark_rows(new)
    assert sorted(map(str, rows)) == sorted(map(str, spark_rows(whole)))
    assert context.groupBy("player_id").count().where("count > 7").count() == 0


def test_incremental_silver_equals_rebuild(spark, root, duck):
    assert_same(jobs.incremental_silver_refresh(spark, root), duck, silver.SILVER_PLAYER_DAILY_SQL)


def test_stamp_snapshot_is_utc(spark):
    import datetime as dt

    from daybook.sources.payloads import stamp_snapshot
    at = dt.datetime(2025, 8, 1, 23, 30, tzinfo=dt.timezone(dt.timedelta(hours=-2)))
    row = stamp_snapshot(spark.range(1), at).collect()[0]
    assert row.snapshot_date == dt.date(2025, 8, 2) and row.snapshot_ts == dt.datetime(2025, 8, 2, 1, 30)
