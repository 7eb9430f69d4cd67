"""Training of diagnosis cascades, and folds that keep a machine together.

Each layer of a cascade learns one class against all classes after it, from the
records that the layers before it would leave over.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from machinewatch import session
from machinewatch.operators import training
from machinewatch.sources.models import LinearModel


def fit_layer(table: DataFrame, positive: int, width: int, iterations: int = 100, name: str = "layer") -> LinearModel:
    """Logistic model that tells the class ``positive`` from the larger ones.

    Records of smaller classes are left out.  Where all records are on one
    side, the model always predicts that side, and 0 where there is none.
    """
    rows = table.where(F.col("label") >= positive).select(
        (F.col("label") == positive).cast("double").alias("label"), array_to_vector("features").alias("features"))
    sides = {r.label for r in rows.select("label").distinct().collect()}
    if len(sides) < 2:
        return LinearModel(name, "logistic", (0.0,) * width, 1.0 if sides == {1.0} else -1.0, 0.5)
    fitted = training.logistic(0.01, iterations).setStandardization(True).fit(rows)
    return LinearModel(name, "logistic", tuple(float(w) for w in fitted.coefficients), float(fitted.intercept), 0.5)


def fit_layers(tables: list[DataFrame], classes: list[int], width: int, iterations: int = 100,
               parallelism: int = 3) -> list[list[LinearModel]]:
    """One cascade for each training table; a few layers are fitted side by side.

    Tables have ``label`` and the array ``features``.  The models are named
    layer1, layer2 and so on.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        fits = [[pool.submit(fit_layer, table, c, width, iterations, f"layer{i}") for i, c in enumerate(classes, 1)]
                for table in tables]
        return [[fit.result() for fit in cascade] for cascade in fits]


def folds_by_key(rows: DataFrame, key: str, folds: int) -> DataFrame:
    """The fold 0 .. folds-1 of every key: its place in the order of all keys, modulo ``folds``.

    Reruns therefore give the same folds, and none is empty while there are as
    many keys as folds.  Keys are sorted in ranges; a range starts at the number
    of keys in the ranges before it.  Null counts as a key.
    """
    ranged = session.staged(rows.select(key).distinct().repartitionByRange(key).sortWithinPartitions(key).select(
        key, F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("row")), "keys")
    sizes = ranged.groupBy("range").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = sizes.select("range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return ranged.join(starts, "range").select(key, ((F.col("row") + F.col("shift")) % folds).cast("int").alias("fold"))
