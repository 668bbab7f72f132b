"""Forecasts: shape of the reports and held-out scores against naive baselines."""

from daybook import jobs


def test_points_forecast_beats_repeating_last_points(spark, root):
    rows = jobs.points_forecast(spark, root).collect()
    assert rows and len({r["player_id"] for r in rows}) == len(rows)
    assert rows[0]["holdout_rmse"] < rows[0]["baseline_rmse"]


def test_price_forecast_report(spark, root):
    rows = jobs.price_change_forecast(spark, root).collect()
    assert rows and len({r["player_id"] for r in rows}) == len(rows)
    assert len({r["snapshot_date"] for r in rows}) == 1
    for r in rows:
        assert r["predicted_move"] in ("rise", "hold", "fall")
        assert abs(r["p_rise"] + r["p_hold"] + r["p_fall"] - 1) < 1e-9
    assert rows[0]["holdout_balanced_accuracy"] >= rows[0]["baseline_balanced_accuracy"]
