"""The main payload from its JSON, the archive of bodies, and feeds that land after their day."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from daybook import jobs
from daybook.session import fresh_dir
from daybook.sources import bodies
from daybook.sources.landed import Landed
from daybook.sources.schemas import ddl
from tests.compare import assert_same


def plain_players(payloads):
    """Each day's newest whole body, parsed without Spark."""
    days = {}
    for row in payloads:
        try:
            days[row["snapshot_date"]] = max(days.get(row["snapshot_date"], (row["snapshot_ts"], 0, {})),
                                             (row["snapshot_ts"], row["request_id"], json.loads(row["body"])), key=lambda x: x[:2])
        except (TypeError, ValueError):
            continue
    declared = {field.split()[0] for field in ddl("player_feed").split(", ")}
    for day, (_, _, body) in days.items():
        for player in {p["id"]: p for p in body["elements"]}.values():      # the last listing counts
            yield (day, player["id"]), player, {name: value for name, value in player.items() if name not in declared}


def test_players_and_unknown_fields_come_from_the_json(spark, root):
    found = {(r["snapshot_date"], r["player_id"]): r for r in jobs.payload_player_days(spark, root).collect()}
    wanted = list(plain_players(Landed(spark, root).bootstrap_payloads.collect()))
    assert len(found) == len(wanted) > 0 and any(extra for _, _, extra in wanted)
    for key, player, extra in wanted:
        row = found[key]
        assert (row["web_name"], row["price_m"]) == (player["web_name"], player["now_cost"] / 10)
        assert json.loads(row["other_fields"] or "{}") == extra
        assert row["starts_per_90"] == float(player["starts_per_90"])        # text on some days, a number on others


def test_every_body_is_archived_once(spark, root, duck):
    assert_same(jobs.raw_payload_archive(spark, root), duck, bodies.RAW_PAYLOAD_ARCHIVE_SQL)


def test_archiving_again_stores_nothing_and_bodies_read_back(spark):
    path, day = fresh_dir(spark, "test-bodies"), dt.date(2025, 12, 1)
    rows = [("a", 1, day, "é{"), ("a", 2, day, None), ("b", 1, day, "é{"), ("b", 2, day, "")]      # made up

    def archive(rows):
        bodies.archive_bodies(spark.createDataFrame(rows, "source string, request_id long, snapshot_date date, body string")
                              .withColumn("body", F.col("body").cast("binary")), path)
        return spark.read.parquet(f"{path}/bodies").count(), spark.read.parquet(f"{path}/requests").count()

    assert archive(rows) == archive(rows[:2]) == archive(rows) == (2, 3)
    assert archive([("a", 3, day + dt.timedelta(1), "é{")]) == (2, 4)
    found = {(r["source"], r["request_id"]): bytes(r["body"]).decode() for r in bodies.read_bodies(spark, path).collect()}
    assert found == {("a", 1): "é{", ("b", 1): "é{", ("b", 2): "", ("a", 3): "é{"}
