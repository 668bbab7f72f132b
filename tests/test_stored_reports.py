"""Tables stored by player, and reports with arguments."""

from __future__ import annotations

import uuid

import pytest

from daybook import jobs
from daybook.plans import analytics, gold
from tests.compare import assert_same, duckdb_for


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_player_momentum(spark, root, duck, data_dir):
    assert_same(jobs.player_momentum(spark, root), duck, analytics.PLAYER_MOMENTUM_SQL)
    odd = f"{data_dir}/odd"
    assert_same(jobs.player_momentum(spark, odd), duckdb_for(odd), analytics.PLAYER_MOMENTUM_SQL)


def test_history_stored_by_player_is_not_shuffled(spark, root):
    plan = _plan(jobs.player_momentum(spark, root))
    assert "Window" in plan and "Exchange" not in plan


def test_regular_movers(spark, root, duck):
    assert_same(jobs.regular_movers(spark, root), duck, gold.REGULAR_MOVERS_SQL)
