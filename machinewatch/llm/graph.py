"""Connected components of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from machinewatch.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked id.

    ``links`` has two long columns a and b, in any order, with any repeats.
    Returns id and component, the smallest id it can reach.  Alternates large
    and small stars: every id passes its smallest neighbour on until only stars
    are left, which takes a number of rounds logarithmic in the longest chain.
    Ids without a link to another are not returned.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
        edges = written(small.select(F.col("e.a").alias("a"), F.col("e.low").alias("b")).where("a <> b").distinct(), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def spanning_links(one: np.ndarray, two: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same ids as the matrix ``linked`` between ``one`` and ``two``, at most one for each row and column."""
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    linked = linked[np.ix_(rows, columns)]
    label, last = np.arange(len(rows)), None
    across = np.zeros(len(columns), np.int64)
    while len(rows) and (last is None or (label != last).any()):
        last = label
        across = np.where(linked, label[:, None], len(rows)).min(axis=0)
        label = np.where(linked, across[None, :], len(rows)).min(axis=1)
    return np.concatenate([one[rows], two[columns]]), np.concatenate([one[rows][label], one[rows][across]])
