"""Attack and defence strength of every team, from a penalised Poisson model of all results.

Expected goals are ``base * edge * attack * concede`` for the home team and without ``edge`` for the
away team. The factors minimise the Poisson loss plus half the squared logarithms of every factor
but ``base``, which has one solution. Matches stay in Spark: each step sums expected goals per team
there, and only the model itself, two numbers per team, is held by the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _solve(value: np.ndarray, expected: np.ndarray, scored: np.ndarray) -> np.ndarray:
    """The x with ``expected * exp(x - value) + x = scored``, by Newton steps that cannot overshoot."""
    rate, x = expected * np.exp(-value), value.copy()
    for _ in range(50):
        now = rate * np.exp(x)
        x = x - np.clip((now + x - scored) / (now + 1), -1, 1)
    return x


def team_strength(fixture_feed: DataFrame, tolerance: float = 1e-6, most_steps: int = 500) -> DataFrame:
    """``(team_id, matches, attack, concede)`` from the finished matches of the newest fixture list.

    Attacks, defences and the two common factors are solved in turn, each exactly while the others
    are held, until none moves. No rows if no goal was scored.
    """
    schema = "team_id bigint, matches bigint, attack double, concede double"
    newest = fixture_feed.select(F.max("snapshot_ts")).scalar()
    played = (fixture_feed.where((F.col("snapshot_ts") == newest) & F.col("finished"))
              .where("team_h_score IS NOT NULL AND team_a_score IS NOT NULL")
              .select("team_h", "team_a", F.col("team_h_score").alias("h"), F.col("team_a_score").alias("a")))
    results = played.groupBy("team_h", "team_a").agg(
        F.count(F.lit(1)).alias("n"), F.sum("h").alias("h"), F.sum("a").alias("a")).checkpoint()
    sides = results.select(F.inline(F.array(
        F.struct(F.col("team_h").alias("team"), "n", F.col("h").alias("scored"), F.col("a").alias("let_in"), F.col("h").alias("home")),
        F.struct(F.col("team_a").alias("team"), "n", F.col("a").alias("scored"), F.col("h").alias("let_in"), F.lit(0).cast("bigint").alias("home")))))
    totals = np.array(sorted(map(tuple, sides.groupBy("team").agg(
        F.sum("n"), F.sum("scored"), F.sum("let_in"), F.sum("home")).collect())), np.int64).reshape(-1, 5)
    teams, matches, scored, let_in, home = totals.T
    if not scored.sum():
        return fixture_feed.sparkSession.createDataFrame([], schema)
    size = len(teams)
    attack, concede, base, edge = np.zeros(size), np.zeros(size), 0.0, 0.0

    def expected() -> np.ndarray:
        """Expected goals of the present model: scored and let in by every team, then all at home and away."""
        model = attack, concede, base, edge

        def run(batches):
            a, c, common, lead = model
            sums = np.zeros(2 * size + 2)
            for batch in batches:
                h, v = (np.searchsorted(teams, batch.column(at).to_numpy()) for at in (0, 1))
                n = batch.column(2).to_numpy()
                goals_h, goals_v = n * np.exp(common + lead + a[h] + c[v]), n * np.exp(common + a[v] + c[h])
                sums += np.concatenate([np.bincount(h, goals_h, size) + np.bincount(v, goals_v, size),
                                        np.bincount(v, goals_h, size) + np.bincount(h, goals_v, size),
                                        [goals_h.sum(), goals_v.sum()]])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["at", "goals"])

        rows = results.select("team_h", "team_a", "n").mapInArrow(run, "at bigint, goals double").groupBy("at").agg(F.sum("goals"))
        return np.array([goals for _, goals in sorted(map(tuple, rows.collect()))])

    for _ in range(most_steps):
        before = np.concatenate([attack, concede, [base, edge]])
        attack = _solve(attack, expected()[:size], scored)
        concede = _solve(concede, expected()[size:2 * size], let_in)
        # What all teams have in common costs nothing in the base, so their logarithms add up to zero.
        base += attack.mean() + concede.mean()
        attack, concede = attack - attack.mean(), concede - concede.mean()
        at_home, away = expected()[2 * size:]
        edge_now = np.array([edge])
        for _ in range(50):          # both common factors together: they share the goals at home
            lead = np.exp(edge_now[0] - edge) * at_home
            shift = np.log(scored.sum() / (lead + away))
            edge_now = _solve(edge_now, lead * np.exp([shift]), np.array([home.sum()]))
        base, edge = base + float(shift), float(edge_now[0])
        if np.abs(np.concatenate([attack, concede, [base, edge]]) - before).max() < tolerance:
            break
    else:
        raise RuntimeError(f"team strengths still move after {most_steps} steps")
    rows = zip(teams.tolist(), matches.tolist(), np.exp(attack).tolist(), np.exp(concede).tolist())
    return fixture_feed.sparkSession.createDataFrame(list(rows), schema)
