"""Physical plan shapes that matter at scale."""

import re

from daybook import jobs
from daybook.plans import analytics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_shuffles_player_rows_once(spark, root):
    plan = _plan(jobs.silver_player_daily(spark, root))
    assert plan.count("Exchange hashpartitioning(id#") == 1
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_core_views_run_no_python(spark, root):
    for name in ("gold_movers", "gold_squad_latest", "gold_value_vs_ownership", "gold_transfer_log",
                 "transfer_cost_check", "manager_league_table", "player_similarity"):
        plan = _plan(getattr(jobs, name)(spark, root))
        assert "EvalPython" not in plan, name


def test_latest_day_reads_one_column_of_the_feed(spark, root):
    text = jobs.gold_value_vs_ownership(spark, root)._jdf.queryExecution().toString()
    assert "ReadSchema: struct<snapshot_date:date>" in text or "struct<snapshot_date:date>" in text


def test_top_movers_limit_before_shuffle(spark, root):
    plan = _plan(analytics.top_movers_per_day(jobs.silver_player_daily(spark, root)))
    assert "WindowGroupLimit" in plan and "Partial" in plan
