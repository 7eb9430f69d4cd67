"""Evaluation of predictions: each report is one aggregate over the
scored rows (one scan), never one count job per number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _div(a: Column, b: Column) -> Column:
    """a / b, or 0 when b is 0."""
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b)


def confusion_aggs(label: str = "label", prediction: str = "prediction", positive_label: float = 1,
                   swap_errors: bool = False) -> list[Column]:
    lab, pred = F.col(label), F.col(prediction)
    pos = F.lit(positive_label)
    scored = pred.isNotNull()
    fp = F.count_if(scored & (lab != pos) & (pred == pos))
    fn = F.count_if(scored & (lab == pos) & (pred != pos))
    if swap_errors:
        fp, fn = fn, fp
    return [
        F.count_if(scored & (lab == pos) & (pred == pos)).alias("tp"),
        fp.alias("fp"),
        F.count_if(scored & (lab != pos) & (pred != pos)).alias("tn"),
        fn.alias("fn"),
        F.count_if(~scored).alias("n_unscored"),
    ]


def binary_confusion(scored: DataFrame, positive_label: float = 1, swap_errors: bool = False,
                     by: list[str] | None = None) -> DataFrame:
    """tp, fp, tn, fn and n_unscored (rows with a null prediction)."""
    aggs = confusion_aggs(positive_label=positive_label, swap_errors=swap_errors)
    return scored.groupBy(*(by or [])).agg(*aggs)


def metrics_from_confusion(conf: DataFrame, keep: list[str] | None = None) -> DataFrame:
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    precision = _div(tp, tp + fp)
    recall = _div(tp, tp + fn)
    return conf.select(
        *(keep or []),
        n.cast("long").alias("n"),
        _div(fp + fn, n).alias("error_rate"),
        _div(tp + tn, n).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _div(2 * precision * recall, precision + recall).alias("f_measure"),
    )


def binary_metrics(scored: DataFrame, positive_label: float = 1, swap_errors: bool = False) -> DataFrame:
    """n, error_rate, accuracy, precision, recall, f_measure (0 on a zero denominator)."""
    return metrics_from_confusion(binary_confusion(scored, positive_label, swap_errors))


def multi_set_metrics(scored: DataFrame, set_col: str = "test_set", positive_label: float = 1,
                      by: list[str] | None = None) -> DataFrame:
    """binary_metrics per test set, plus a ``mean`` row: unweighted means of
    the sets' metrics, F from the mean precision and mean recall, n the total.

    ``by`` evaluates several models (e.g. one per sweep trial) in the same
    pass: one aggregate over all scored rows, grouped by model and set.
    """
    by = by or []
    per_set = metrics_from_confusion(
        binary_confusion(scored, positive_label, by=[*by, set_col]), keep=[*by, set_col])
    p, r = F.avg("precision"), F.avg("recall")
    mean = per_set.groupBy(*by).agg(
        F.lit("mean").alias(set_col),
        F.sum("n").cast("long").alias("n"),
        F.avg("error_rate").alias("error_rate"),
        F.avg("accuracy").alias("accuracy"),
        p.alias("precision"),
        r.alias("recall"),
        _div(2 * p * r, p + r).alias("f_measure"),
    )
    return per_set.unionByName(mean)


def confusion_matrix(scored: DataFrame, classes: list[int] = (0, 1, 2)) -> DataFrame:
    """Counts per true class (row) and predicted class (pred_<c>), zero-filled,
    with the row total; rows with a null prediction are left out."""
    spark = scored.sparkSession
    counts = scored.where(F.col("prediction").isNotNull() & F.col("label").isin(*classes)).groupBy(
        "label").agg(*[F.count_if(F.col("prediction") == c).alias(f"pred_{c}") for c in classes])
    labels = spark.createDataFrame([(int(c),) for c in classes], "label int")
    out = labels.join(counts, "label", "left").select(
        "label", *[F.coalesce(f"pred_{c}", F.lit(0)).cast("long").alias(f"pred_{c}") for c in classes])
    total = None
    for c in classes:
        total = F.col(f"pred_{c}") if total is None else total + F.col(f"pred_{c}")
    return out.withColumn("total", total.cast("long"))


def best_trial(trials: DataFrame, exclude_perfect: bool = True) -> DataFrame:
    """The trial with the highest F (0 < F, and F < 1 when excluding perfect
    scores); the earliest ``iterations`` wins a tie.  No candidate, no row."""
    cond = F.col("f_measure") > 0
    if exclude_perfect:
        cond = cond & (F.col("f_measure") < 1)
    return (trials.where(cond).orderBy(F.desc("f_measure"), F.asc("iterations")).limit(1)
            .select("iterations", "accuracy", "precision", "recall", "f_measure"))


def filter_predictions(scored: DataFrame, mode: str = "wrong") -> DataFrame:
    """Keep wrong rows, right rows, ``label=L`` or ``prediction=P``;
    a null prediction never passes."""
    lab, pred = F.col("label"), F.col("prediction")
    if mode == "wrong":
        cond = lab != pred
    elif mode == "correct":
        cond = lab == pred
    elif mode.startswith("label="):
        cond = lab == F.lit(int(mode.split("=", 1)[1]))
    elif mode.startswith("prediction="):
        cond = pred == F.lit(int(mode.split("=", 1)[1]))
    else:
        raise ValueError(f"unknown filter mode {mode!r}")
    return scored.where(F.coalesce(cond, F.lit(False)))


def class_counts(records: DataFrame) -> DataFrame:
    """Rows per label, the total of all rows and each label's share."""
    per = records.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))
    # The window runs over the per-label table (one row per class), not the records.
    total = F.sum("n_rows").over(Window.partitionBy()).cast("long")
    return per.select("label", "n_rows", total.alias("total")).select(
        "label", "n_rows", "total", (F.col("n_rows") / F.col("total")).alias("share"))


def cascade_report(cascaded: DataFrame, states: list[tuple[str, int]], passed_from_stage: int = 1) -> DataFrame:
    """Per state: rows given it, correct ones, rows of its true class, hit
    rate, and the share of all rows that left after stage ``passed_from_stage``.

    One aggregate computes every number; the result is unpivoted to one
    row per state.
    """
    st, lab = F.col("state"), F.col("label")
    aggs = [F.count(F.lit(1)).alias("__all"),
            F.count_if(F.col("exit_stage") > passed_from_stage).alias("__passed")]
    for i, (name, cls) in enumerate(states):
        aggs += [F.count_if(st == name).alias(f"__p{i}"),
                 F.count_if((st == name) & (lab == cls)).alias(f"__c{i}"),
                 F.count_if(lab == cls).alias(f"__k{i}")]
    one = cascaded.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("state"), F.col(f"__p{i}").alias("predicted"),
                 F.col(f"__c{i}").alias("correct"), F.col(f"__k{i}").alias("class_rows"))
        for i, (name, _) in enumerate(states)
    ])
    out = one.select(F.explode(rows).alias("r"), "__all", "__passed").select("r.*", "__all", "__passed")
    return out.select(
        "state", "predicted", "correct", "class_rows",
        _div(F.col("correct"), F.col("class_rows")).alias("hit_rate"),
        _div(F.col("__passed"), F.col("__all")).alias("passed_stage1"),
    )
