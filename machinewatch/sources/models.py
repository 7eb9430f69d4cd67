"""Saved classifiers: linear models (one row each) and random forests
(one row per tree node).

A model is a fixed-size parameter, not data that grows with the input: the
loaders read the rows of the requested models once and
return small Python objects that the scoring operators send to the
executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from machinewatch.sources.tables import SAVED_MODELS


@dataclass(frozen=True)
class LinearModel:
    name: str
    family: str            # "svm" or "logistic"
    weights: tuple[float, ...]
    intercept: float
    threshold: float | None

    @property
    def n_features(self) -> int:
        return len(self.weights)


@dataclass
class Forest:
    name: str
    trees: dict[int, dict[int, tuple]] = field(default_factory=dict)

    @property
    def classes(self) -> list[int]:
        found = {n[4] for t in self.trees.values() for n in t.values() if n[4] is not None}
        return list(range(max(found) + 1)) if found else []


def load_linear_models(saved_models: DataFrame, names: list[str] | None = None,
                       n_features: int | None = None) -> dict[str, LinearModel]:
    """Read linear models by name or width; raises if one is missing or unusable."""
    rows = saved_models
    if names is not None:
        rows = rows.where(F.col("model_name").isin(*names))
    if n_features is not None:
        rows = rows.where(F.col("n_features") == n_features)
    models = {}
    for r in rows.collect():
        w = r["weights"]
        usable = (w is not None and len(w) == r["n_features"] and all(v is not None for v in w)
                  and r["intercept"] is not None)
        if not usable:
            raise ValueError(f"saved model {r['model_name']} is not usable")
        models[r["model_name"]] = LinearModel(r["model_name"], r["family"], tuple(float(v) for v in w),
                                              float(r["intercept"]), r["threshold"])
    missing = set(names or []) - set(models)
    if missing:
        raise KeyError(f"saved models not found: {sorted(missing)}")
    return models


def load_forest(forest_nodes: DataFrame, name: str, strict: bool = False) -> Forest:
    """Read one forest's nodes.

    With ``strict`` a broken tree (missing root or child) raises; otherwise a row reaching a broken node gets no
    vote from that tree, and the other trees still vote.
    """
    rows = forest_nodes.where(F.col("model_name") == name)
    forest = Forest(name)
    for r in rows.collect():
        forest.trees.setdefault(r["tree"], {})[r["node"]] = (
            r["feature"], r["split"], r["left_child"], r["right_child"], r["leaf_class"])
    if not forest.trees:
        raise KeyError(f"forest {name} not found")
    problem = forest_problem(forest)
    if problem and strict:
        raise ValueError(f"forest {name} is not usable: {problem}")
    return forest


def linear_model_rows(spark: SparkSession, models: list[LinearModel], machine_kind: str, path: str) -> DataFrame:
    """Fitted linear models as rows of the saved_models table."""
    saved_at = datetime.now(timezone.utc).replace(tzinfo=None)
    return spark.createDataFrame([(m.name, m.family, machine_kind, m.n_features, list(m.weights), m.intercept,
                                   m.threshold, path, saved_at) for m in models], SAVED_MODELS)


def forest_rows(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The forest of a saved pipeline (its only stage) as rows of the forest_nodes table.

    Each tree votes for the class that its leaf predicts.
    """
    node = F.col("nodeData")
    inner = node.getField("leftChild") >= 0
    split = node.getField("split")
    return spark.read.parquet(f"{path}/stages/*/data").select(
        F.lit(name).alias("model_name"), F.col("treeID").cast("int").alias("tree"),
        (node.getField("id") + 1).cast("int").alias("node"),
        F.when(inner, split.getField("featureIndex")).cast("int").alias("feature"),
        F.when(inner, F.get(split.getField("leftCategoriesOrThreshold"), 0)).alias("split"),
        F.when(inner, node.getField("leftChild") + 1).cast("int").alias("left_child"),
        F.when(inner, node.getField("rightChild") + 1).cast("int").alias("right_child"),
        F.when(~inner, node.getField("prediction")).cast("int").alias("leaf_class"))


def forest_problem(forest: Forest) -> str | None:
    for t, nodes in forest.trees.items():
        if 1 not in nodes:
            return f"tree {t} has no root"
        for node, (_, _, left, right, leaf) in nodes.items():
            if leaf is None and (left not in nodes or right not in nodes):
                return f"tree {t} node {node} is incomplete"
    return None


def model_inventory(saved_models: DataFrame, forest_nodes: DataFrame) -> DataFrame:
    """One row per saved model with kind, size and whether it is usable.

    Forest checks are joins inside the node table: every tree needs a root,
    every inner node's children must exist, every leaf needs a class.
    """
    linear = saved_models.select(
        "model_name", F.lit("linear").alias("kind"),
        F.col("n_features").cast("int").alias("n_features"),
        F.lit(None).cast("int").alias("n_trees"),
        (F.coalesce(F.size(F.filter("weights", lambda v: v.isNotNull())) == F.col("n_features"),
                    F.lit(False)) & F.col("intercept").isNotNull()).alias("usable"),
    )
    nodes = forest_nodes.dropDuplicates(["model_name", "tree", "node"])
    ids = nodes.select("model_name", "tree", F.col("node").alias("child"))
    inner = nodes.where(F.col("leaf_class").isNull())
    left_ok = inner.join(ids.withColumnRenamed("child", "left_child"),
                         ["model_name", "tree", "left_child"], "left_anti")
    right_ok = inner.join(ids.withColumnRenamed("child", "right_child"),
                          ["model_name", "tree", "right_child"], "left_anti")
    bad_nodes = (left_ok.select("model_name").union(right_ok.select("model_name"))
                 .distinct().withColumn("__bad_node", F.lit(True)))
    per_tree = nodes.groupBy("model_name", "tree").agg(F.max((F.col("node") == 1).cast("int")).alias("root"))
    per_model = per_tree.groupBy("model_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_trees"),
        F.min("root").alias("__roots"))
    forests = per_model.join(bad_nodes, "model_name", "left").select(
        "model_name", F.lit("forest").alias("kind"), F.lit(None).cast("int").alias("n_features"),
        "n_trees", ((F.col("__roots") == 1) & F.col("__bad_node").isNull()).alias("usable"))
    return linear.unionByName(forests)
