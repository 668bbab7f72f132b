"""Season reviews against DuckDB statements and by brute force."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from daybook import jobs
from daybook.operators.ranking import before_in_order, previous_in_order
from daybook.plans import season


def test_best_eleven_by_trying_all():
    rng = random.Random(5)
    limits = {1: (1, 1), 2: (3, 5), 3: (2, 5), 4: (1, 3)}
    for _ in range(8):
        players = [(kind, rng.randint(-1, 3), number) for number, kind in enumerate([1] * 2 + [2] * 5 + [3] * 4 + [4] * 3)]
        legal = [team for team in itertools.combinations(players, 11)
                 if all(low <= sum(p[0] == kind for p in team) <= high for kind, (low, high) in limits.items())]
        best = max((sum(p[1] for p in team), -sum(p[2] for p in team)) for team in legal)
        found = [players[number] for number in season.best_eleven(players, limits)]
        assert len(found) == 11 and (sum(p[1] for p in found), -sum(p[2] for p in found)) == best
    assert season.best_eleven(players[2:], limits) == []


def test_best_eleven_is_legal_each_gameweek(spark, root):
    found = jobs.best_eleven_by_gameweek(spark, root)
    assert found.columns == ["gameweek", "player_id", "web_name", "element_type", "points"]
    sizes = found.groupBy("gameweek").agg(F.count_distinct("player_id").alias("n")).collect()
    assert sizes and all(row["n"] == 11 for row in sizes)


def test_order_over_many_ranges(spark):
    numbers = random.Random(2).sample(range(100_000), 3000)
    df = spark.createDataFrame([(n, n % 5) for n in numbers], "v long, c long").repartition(7)
    want = sorted(numbers)
    got = previous_in_order(df, [F.col("v").desc()], F.col("v"), "above").collect()
    assert {r["v"]: r["above"] for r in got} == dict(zip(want, [*want[1:], None]))
    sums = dict(zip(want, itertools.accumulate((n % 5 for n in want), initial=0)))
    got = before_in_order(df, "v", "c", "smaller", "n").collect()
    assert {r["v"]: r["smaller"] for r in got} == sums and {r["n"] for r in got} == {sum(n % 5 for n in want)}
