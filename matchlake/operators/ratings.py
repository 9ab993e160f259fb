"""Hero strength ratings and a draft win model, fitted with Spark MLlib.

Each used match is one example: +1 for every Radiant lineup position a hero
holds and -1 for every Dire one (hero 0, an empty slot, is ignored), label
radiant_win.  MLlib's LogisticRegression aggregates gradients over the
partitions with a tree reduction, so the fit scales with the cluster.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.columns import lineup_used, team_lineup
from matchlake.functions.schema import DIRE_BIT
from matchlake.session import written_table


def draft_features(matches: DataFrame, heroes: list[int], *keep: str) -> DataFrame:
    """Signed hero counts per match as a vector with one place for each of heroes."""
    lineups = F.struct(team_lineup(F.col("players"), 0).alias("radiant"), team_lineup(F.col("players"), DIRE_BIT).alias("dire"))
    # In a generator, so that lineups are made once per match and not again for every hero.
    used = matches.where(lineup_used()).select(*keep, F.inline(F.array(lineups)))

    def count_of(arr, h):
        return F.size(F.filter(arr, lambda x: x == h))

    signed = F.transform(
        F.array(*[F.lit(h) for h in heroes]) if heroes else F.array(F.lit(0)),
        lambda h: F.when(h == 0, F.lit(0.0)).otherwise((count_of("radiant", h) - count_of("dire", h)).cast("double")),
    )
    counted = used.select(*keep, "radiant", "dire", array_to_vector(signed).alias("counts"))
    # The assembler stores a vector by its few places that aren't zero.
    size = VectorSizeHint(inputCol="counts", size=max(len(heroes), 1))
    return VectorAssembler(inputCols=["counts"], outputCol="features").transform(size.transform(counted)).drop("counts")


def hero_ids(matches: DataFrame) -> list[int]:
    """The distinct heroes of used lineups, without the empty place 0: as many as the game has."""
    found = matches.where(lineup_used()).select(F.explode("players.hero_id").alias("h")).where("h <> 0").distinct()
    return sorted(r.h for r in found.collect())


def fit_draft_model(
    train: DataFrame, reg_total: float = 1.0, tol: float = 1e-12, max_iter: int = 1000
) -> LogisticRegressionModel:
    """Maximise log-likelihood minus reg_total/2 * sum of squared ratings.

    MLlib minimises mean loss + regParam/2 * |w|^2, so regParam is reg_total
    divided by the number of examples; standardization is off so that the
    penalty applies to the ratings themselves, and the intercept is free.
    """
    n = train.count()
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=reg_total / max(n, 1),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        tol=tol,
        maxIter=max_iter,
    )
    return lr.fit(train)


def hero_strength_rating(matches: DataFrame) -> DataFrame:
    """Rating per hero: the L2-penalised logistic model's coefficient, with games
    = lineup positions holding it."""
    heroes = hero_ids(matches)
    if not heroes:
        return matches.sparkSession.createDataFrame([], "hero_id int, rating double, games long")
    feats = draft_features(matches, heroes, "radiant_win").select(
        "features", "radiant", "dire", F.col("radiant_win").cast("double").alias("label")
    )
    train = feats.select("features", "label").persist()
    model = fit_draft_model(train)
    train.unpersist()
    ratings = [float(x) for x in model.coefficients.toArray()]
    games = (
        feats.select(F.explode(F.concat("radiant", "dire")).alias("hero_id"))
        .where(F.col("hero_id") != 0)
        .groupBy("hero_id")
        .agg(F.count(F.lit(1)).alias("games"))
    )
    spark = matches.sparkSession
    table = spark.createDataFrame(
        list(zip(heroes, ratings)), "hero_id int, rating double"
    )
    out = games.join(F.broadcast(table), "hero_id").select("hero_id", "rating", "games")
    return out


def log_loss(predictions: DataFrame, prob: str = "p", label: str = "label") -> float:
    """Mean log loss of probabilities against 0/1 labels (probabilities clipped)."""
    eps = 1e-15
    p = F.least(F.greatest(F.col(prob), F.lit(eps)), F.lit(1 - eps))
    loss = -(F.col(label) * F.log(p) + (1 - F.col(label)) * F.log(1 - p))
    value = predictions.agg(F.avg(loss)).first()[0]
    return float("nan") if value is None else float(value)


def baseline_log_loss(labels: DataFrame, share: float, label: str = "label") -> float:
    """Log loss of always predicting the same probability."""
    share = min(max(share, 1e-15), 1 - 1e-15)
    return log_loss(labels.withColumn("p", F.lit(share)), "p", label)


def train_and_score(train_matches: DataFrame, score_matches: DataFrame, reg_total: float = 1.0):
    """Fit on the typed history and score page matches.

    Returns (scores, model, report): scores has match_seq_num and p_radiant_win, 0.5 for
    every match if the history has nothing to learn from, when model is None;
    report holds the heroes in the order of the model's coefficients, and log losses
    of the model and of always predicting the training Radiant win share, on the
    scored matches that carry a result.
    """
    # Heroes the history lacks say nothing about a draft.
    heroes = hero_ids(train_matches)
    train = draft_features(train_matches, heroes, "radiant_win").select(
        "features", F.col("radiant_win").cast("double").alias("label")
    ).persist()
    rows, share = train.agg(F.count("*"), F.coalesce(F.avg("label"), F.lit(0.5))).first()
    model = fit_draft_model(train, reg_total=reg_total, tol=1e-9, max_iter=200) if rows else None
    drafts = draft_features(score_matches, heroes, "match_seq_num", "radiant_win")
    chance = vector_to_array("probability")[1] if model else F.lit(0.5)
    scored = (model.transform(drafts) if model else drafts).select(
        "match_seq_num",
        chance.alias("p_radiant_win"),
        F.col("radiant_win").cast("double").alias("label"),
    )
    scored = written_table(scored, "draft-scores")  # read for both losses and by the caller
    known = scored.where(F.col("label").isNotNull())
    report = {
        "heroes": heroes,
        "training_rows": rows,
        "training_radiant_share": share,
        "model_log_loss": log_loss(known, "p_radiant_win"),
        "baseline_log_loss": baseline_log_loss(known, share),
    }
    train.unpersist()
    return scored.select("match_seq_num", "p_radiant_win"), model, report


__all__ = [
    "hero_strength_rating",
    "train_and_score",
    "fit_draft_model",
    "draft_features",
    "hero_ids",
    "log_loss",
]
