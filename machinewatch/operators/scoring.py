"""Scoring with saved linear models and random forests.

Margins and votes are computed a batch at a time (see
``functions.classifiers``); classes are named from them by plain column
expressions.  Several models score the same rows in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from machinewatch.functions.classifiers import linear_margins, tree_votes
from machinewatch.sources.models import Forest, LinearModel


def margins(features: Column, models: list[LinearModel]) -> Column:
    """Array of w . x + b per model; null where the width differs or a feature is null."""
    return linear_margins(features, [m.weights for m in models], [m.intercept for m in models])


def predict_from_margin(m: Column, model: LinearModel) -> Column:
    """Hard class (class 1 only when strictly above the threshold), or the
    raw margin when the model's threshold is cleared; null stays null."""
    if model.threshold is None:
        return m
    th = F.lit(float(model.threshold))
    score = m if model.family == "svm" else F.lit(1.0) / (F.lit(1.0) + F.exp(-m))
    return (score > th).cast("double")


def predict(features: Column, model: LinearModel) -> Column:
    return predict_from_margin(F.get(margins(features, [model]), 0), model)


def score_models(df: DataFrame, models: list[LinearModel], features: str = "features",
                 keep: list[str] | None = None) -> DataFrame:
    """One row per input row and model: model_name, margin, prediction."""
    keep = keep if keep is not None else [c for c in df.columns if c != features]
    names = F.array(*[F.lit(m.name) for m in models])
    out = df.select(*keep, F.posexplode(margins(F.col(features), models)).alias("__model", "margin")).select(
        *keep, F.get(names, "__model").alias("model_name"), "margin")
    pred = None
    for m in models:
        p = predict_from_margin(F.col("margin"), m)
        pred = F.when(F.col("model_name") == m.name, p) if pred is None else pred.when(
            F.col("model_name") == m.name, p)
    return out.withColumn("prediction", pred)


def forest_votes(features: Column, forest: Forest, n_features: int) -> Column:
    """votes[c] = number of trees voting class c (null on a width mismatch)."""
    return tree_votes(features, [nodes for _, nodes in sorted(forest.trees.items())], len(forest.classes), n_features)


def forest_prediction(votes: Column) -> Column:
    """Class with most votes; a tie goes to the smallest class.  Null when every tree abstains."""
    most = F.array_max(votes)
    return F.when(most > 0, (F.array_position(votes, most) - 1).cast("int"))


def score_forest(df: DataFrame, forest: Forest, n_features: int, features: str = "features",
                 keep: list[str] | None = None) -> DataFrame:
    keep = keep if keep is not None else [c for c in df.columns if c != features]
    scored = df.select(*keep, forest_votes(F.col(features), forest, n_features).alias("votes"))
    return scored.select(*keep, forest_prediction(F.col("votes")).alias("prediction"), "votes")
