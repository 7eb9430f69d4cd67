"""Diagnosis cascades: an ordered list of (model, exit_class, state) stages
and a fallback state.

A row leaves at the first stage whose prediction equals that stage's exit
class; rows that leave no stage get the fallback state at the last stage.
All models score a row in one pass and a ``CASE WHEN`` picks its exit, so
every row is kept and nothing shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from machinewatch.operators import scoring
from machinewatch.sources.models import LinearModel


@dataclass(frozen=True)
class Stage:
    model: LinearModel
    exit_class: float
    state: str


def cascade_columns(features: Column, stages: list[Stage], fallback: str) -> tuple[Column, Column]:
    """(state, exit_stage) columns; both null when a row cannot be scored."""
    width = stages[0].model.n_features
    margins = scoring.margins(features, [s.model for s in stages])
    preds = [scoring.predict_from_margin(F.get(margins, i), s.model) for i, s in enumerate(stages)]
    state = exit_stage = None
    for i, (s, p) in enumerate(zip(stages, preds), start=1):
        hit = p == F.lit(float(s.exit_class))
        state = F.when(hit, F.lit(s.state)) if state is None else state.when(hit, F.lit(s.state))
        exit_stage = F.when(hit, F.lit(i)) if exit_stage is None else exit_stage.when(hit, F.lit(i))
    state = state.otherwise(F.lit(fallback))
    exit_stage = exit_stage.otherwise(F.lit(len(stages)))
    ok = F.size(features) == width
    return F.when(ok, state), F.when(ok, exit_stage).cast("int")


def run_cascade(df: DataFrame, stages: list[Stage], fallback: str, features: str = "features",
                keep: list[str] | None = None) -> DataFrame:
    keep = keep if keep is not None else [c for c in df.columns if c != features]
    state, stage = cascade_columns(F.col(features), stages, fallback)
    return df.select(*keep, state.alias("state"), stage.alias("exit_stage"))


def any_verdict(scored_frames: DataFrame, normal_class: float = 0, key: str = "capture_id",
                normal: str = "Normal", abnormal: str = "unNormal") -> DataFrame:
    """Per key: ``normal`` when any frame is predicted ``normal_class``."""
    return scored_frames.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.bool_or(F.coalesce(F.col("prediction") == F.lit(float(normal_class)), F.lit(False))).alias("__any"),
    ).select(key, "n_frames", F.when(F.col("__any"), F.lit(normal)).otherwise(F.lit(abnormal)).alias("verdict"))
