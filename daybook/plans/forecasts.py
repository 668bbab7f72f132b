"""Forecasts learnt from the snapshot history with Spark MLlib.

Features come from window functions over each player's history; labels are the next snapshot
row's outcome. Models are trained on earlier days and scored on later ones (a time-ordered
split, so no future row informs a past prediction), and each report carries its held-out score
beside a naive baseline so a reader can judge the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.runs import newest_rows

PRICE_FEATURES = ("price_m", "ownership_pct", "ownership_chg_1d", "ownership_chg_3d", "net_transfers_event",
                  "transfers_in_event", "transfers_out_event", "price_chg_1d", "price_chg_since_start",
                  "pressure", "in_share", "days_since_change")

PRICE_CLASSES = ("fall", "hold", "rise")


def price_features(silver: DataFrame) -> DataFrame:
    """Per player and day: ownership, transfer flow and price history, nulls as 0, with the label
    ``next_move`` (0 fall, 1 hold, 2 rise) of the next snapshot row where there is one."""
    w = Window.partitionBy("player_id").orderBy("snapshot_date")
    nxt = F.lead("price_m").over(w) - F.col("price_m")
    changed = F.when(F.col("price_chg_1d") != 0, F.col("snapshot_date"))
    last_change = F.last(changed, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    first_day = F.first("snapshot_date").over(w.rowsBetween(Window.unboundedPreceding, 0))
    df = silver.select(
        "snapshot_date", "player_id", "web_name", "price_m", "ownership_pct", "ownership_chg_1d",
        "ownership_chg_3d", "net_transfers_event", "transfers_in_event", "transfers_out_event",
        "price_chg_1d", "price_chg_since_start",
        F.when(F.col("ownership_pct") > 0,
               F.col("net_transfers_event") / (F.col("ownership_pct") * 100000)).alias("pressure"),
        F.when((F.col("transfers_in_event") + F.col("transfers_out_event")) > 0,
               F.col("transfers_in_event") / (F.col("transfers_in_event") + F.col("transfers_out_event"))
               ).alias("in_share"),
        F.datediff("snapshot_date", F.coalesce(last_change, first_day)).alias("days_since_change"),
        F.when(nxt.isNull(), None).when(nxt < 0, 0).when(nxt > 0, 2).otherwise(1).alias("next_move"))
    return df.fillna(0, subset=list(PRICE_FEATURES))


def _time_split(df: DataFrame, col: str, share: float) -> tuple[DataFrame, DataFrame]:
    cut = df.select(F.percentile_approx(F.unix_date(col) if col.endswith("date") else F.col(col), share)).scalar()
    key = F.unix_date(col) if col.endswith("date") else F.col(col)
    return df.where(key <= cut), df.where(key > cut)


def price_change_forecast(silver: DataFrame, train_share: float = 0.8, seed: int = 7) -> DataFrame:
    """Predict whether each player's price rises, falls or holds on the next snapshot day.

    Most days hold, so the random forest weights each class by its inverse frequency. Earlier
    days train and later days are held out. Returns one row per player on the newest day with
    the predicted move and class probabilities, and, for the held-out days, plain accuracy and
    balanced accuracy (mean recall over the three moves) beside those of always predicting
    'hold'.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    data = price_features(silver).checkpoint()
    known = data.where(F.col("next_move").isNotNull())
    train, held = _time_split(known, "snapshot_date", train_share)
    # Three classes: the per-class counts are three numbers.
    counts = {r[0]: r[1] for r in train.groupBy("next_move").count().collect()}
    total = sum(counts.values())
    weight = F.lit(0.0)
    for cls, n in counts.items():
        weight = F.when(F.col("next_move") == cls, F.lit(total / (len(counts) * n))).otherwise(weight)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(PRICE_FEATURES), outputCol="_x"),
        RandomForestClassifier(featuresCol="_x", labelCol="next_move", weightCol="_w", numTrees=40,
                               maxDepth=8, seed=seed, predictionCol="_pred", probabilityCol="_prob"),
    ])
    model = pipeline.fit(train.withColumn("_w", weight))
    hit = (F.col("_pred") == F.col("next_move")).cast("double")
    per_class = model.transform(held).groupBy("next_move").agg(
        F.avg(hit).alias("recall"), F.count(F.lit(1)).alias("n"), F.sum(hit).alias("hits"))
    rows = per_class.collect()
    n_held = sum(r["n"] for r in rows) or 1
    accuracy = sum(r["hits"] for r in rows) / n_held
    balanced = sum(r["recall"] for r in rows) / max(len(rows), 1)
    base_accuracy = sum(r["n"] for r in rows if r["next_move"] == 1) / n_held
    base_balanced = 1 / max(len(rows), 1)
    latest = model.transform(newest_rows(data, "snapshot_date"))
    prob = vector_to_array("_prob")
    names = F.array(*[F.lit(c) for c in PRICE_CLASSES])
    return latest.select(
        "snapshot_date", "player_id", "web_name",
        names[F.col("_pred").cast("int")].alias("predicted_move"),
        prob[2].alias("p_rise"), prob[1].alias("p_hold"), prob[0].alias("p_fall"),
        F.lit(accuracy).alias("holdout_accuracy"), F.lit(balanced).alias("holdout_balanced_accuracy"),
        F.lit(base_accuracy).alias("baseline_accuracy"),
        F.lit(base_balanced).alias("baseline_balanced_accuracy"))


POINTS_FEATURES = ("points", "form", "expected_goals", "expected_assists", "minutes_in_gameweek",
                   "rolling_points", "next_difficulty", "price_m")


def points_features(players: DataFrame, gw_points: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Per player and gameweek: form, expected goals and assists, minutes played that gameweek,
    recent points, price and the difficulty of the team's matches in the next gameweek; label
    ``next_points`` is the player's points in the next gameweek where known."""
    at = players.select(F.col("id").alias("player_id"), F.col("snapshot_date").alias("as_of"), "team",
                        "form", "expected_goals", "expected_assists", "price_m")
    rows = gw_points.join(at, ["player_id", "as_of"], "left")
    w = Window.partitionBy("player_id").orderBy("gameweek")
    rows = rows.select(
        "*",
        (F.col("minutes") - F.coalesce(F.lag("minutes").over(w), F.lit(0))).alias("minutes_in_gameweek"),
        F.avg("points").over(w.rowsBetween(-3, 0)).alias("rolling_points"),
        F.when(F.lead("gameweek").over(w) == F.col("gameweek") + 1, F.lead("points").over(w)).alias("next_points"))
    newest = fixtures.where(F.col("snapshot_ts") == fixtures.select(F.max("snapshot_ts")).scalar())
    sides = newest.select("event", F.inline(F.array(
        F.struct(F.col("team_h").alias("team"), F.col("team_h_difficulty").alias("d")),
        F.struct(F.col("team_a").alias("team"), F.col("team_a_difficulty").alias("d")))))
    difficulty = sides.where(F.col("event").isNotNull()).groupBy("team", "event").agg(
        F.avg("d").alias("next_difficulty"))
    rows = rows.join(difficulty, (rows["team"] == difficulty["team"])
                     & (difficulty["event"] == rows["gameweek"] + 1), "left").drop(difficulty["team"])
    # A team without a match next gameweek ranks above the hardest rating, which is 5.
    return rows.fillna({"next_difficulty": 6}).fillna(0, subset=list(POINTS_FEATURES))


def points_forecast(players: DataFrame, gw_points: DataFrame, fixtures: DataFrame,
                    train_share: float = 0.75, seed: int = 7) -> DataFrame:
    """Predict the coming gameweek's points of every player listed on the newest day.

    Gradient-boosted trees learn from earlier gameweeks; later gameweeks are held out. Returns
    one row per player with the predicted points and the held-out RMSE of the model and of
    repeating the player's last points.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    data = points_features(players, gw_points, fixtures).checkpoint()
    known = data.where(F.col("next_points").isNotNull())
    train, held = _time_split(known, "gameweek", train_share)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(POINTS_FEATURES), outputCol="_x"),
        GBTRegressor(featuresCol="_x", labelCol="next_points", maxIter=40, maxDepth=4, seed=seed,
                     predictionCol="_pred"),
    ])
    model = pipeline.fit(train)
    err = model.transform(held).agg(
        F.sqrt(F.avg(F.pow(F.col("_pred") - F.col("next_points"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("points") - F.col("next_points"), 2))).alias("base")).collect()[0]
    listed = players.where(F.col("snapshot_date") == players.select(F.max("snapshot_date")).scalar()).select(
        F.col("id").alias("player_id")).distinct()
    newest = data.select(F.max("gameweek")).first()[0]
    latest = data.where(F.col("gameweek") == newest).join(listed, "player_id", "left_semi")
    return model.transform(latest).select(
        "player_id", (F.col("gameweek") + 1).alias("gameweek"), F.col("_pred").alias("predicted_points"),
        F.lit(err["rmse"]).alias("holdout_rmse"), F.lit(err["base"]).alias("baseline_rmse"))
