"""Quality checks and keyed player tables."""

import pytest
from pyspark.sql import functions as F
from daybook.plans import dimensions as d
from daybook.plans.normalize import player_daily
from daybook.plans.silver import silver_player_daily
from daybook.sources.landed import Landed
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def players(spark, root):
    t = Landed(spark, root)
    return player_daily(t.player_feed, t.team_feed, t.position_types, t.gameweek_feed).cache()


def test_scd2_day_by_day_equals_batch(players):
    whole = d.merge_player_dimension(None, players)
    cut = "2025-10-01"
    first = d.merge_player_dimension(None, players.where(F.col("snapshot_date") < cut))
    later = d.merge_player_dimension(first, players.where(F.col("snapshot_date") >= cut))
    assert sorted(spark_rows(later)) == sorted(spark_rows(whole))
    # Replaying an already merged day leaves the table unchanged.
    replay = d.merge_player_dimension(later, players.where(F.col("snapshot_date") == cut))
    assert sorted(spark_rows(replay)) == sorted(spark_rows(whole))


def test_state_upsert_order_free(players):
    silver = silver_player_daily(players)
    whole = d.upsert_player_state(None, silver)
    late = d.upsert_player_state(None, silver.where(F.col("snapshot_date") >= "2025-10-01"))
    both = d.upsert_player_state(late, silver.where(F.col("snapshot_date") < "2025-10-01"))
    again = d.upsert_player_state(both, silver.where(F.col("snapshot_date") == "2025-10-05"))
    assert sorted(spark_rows(both)) == sorted(spark_rows(whole)) == sorted(spark_rows(again))
