"""Daily snapshot, silver and gold builders against independent DuckDB statements."""

import pytest

from daybook import jobs
from daybook.plans import gold, normalize, silver
from tests.compare import assert_same

CASES = [
    ("player_daily", normalize.PLAYER_DAILY_SQL),
    ("teams_daily", normalize.TEAMS_DAILY_SQL),
    ("gameweeks_daily", normalize.GAMEWEEKS_DAILY_SQL),
    ("fixtures_daily", normalize.FIXTURES_DAILY_SQL),
    ("manager_gw_history_daily", normalize.MANAGER_GW_HISTORY_DAILY_SQL),
    ("manager_transfers_daily", normalize.MANAGER_TRANSFERS_DAILY_SQL),
    ("manager_picks_current", normalize.MANAGER_PICKS_CURRENT_SQL),
    ("current_gameweek_by_day", normalize.CURRENT_GAMEWEEKS_SQL),
    ("silver_player_daily", silver.SILVER_PLAYER_DAILY_SQL),
    ("silver_manager_transfers", silver.SILVER_MANAGER_TRANSFERS_SQL),
    ("gold_movers", gold.GOLD_MOVERS_SQL),
    ("gold_squad_latest", gold.GOLD_SQUAD_LATEST_SQL),
    ("gold_value_vs_ownership", gold.GOLD_VALUE_VS_OWNERSHIP_SQL),
    ("gold_transfer_log", gold.GOLD_TRANSFER_LOG_SQL),
    ("gold_transfer_log_deduped", gold.GOLD_TRANSFER_LOG_DEDUPED_SQL),
    ("name_dimension", gold.NAME_DIMENSION_SQL),
    ("unmatched_squad_names", gold.UNMATCHED_SQUAD_NAMES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, duck, name, sql):
    assert_same(getattr(jobs, name)(spark, root), duck, sql)
