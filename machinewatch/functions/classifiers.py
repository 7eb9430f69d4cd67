"""Margins of linear models and votes of forests, one Arrow batch at a time.

Feature arrays are hundreds of values wide.  Spark's array functions handle
them element by element outside compiled code; here a batch becomes one
matrix, all linear models are one product with it, and all trees of a forest
are walked together.  Models are small fixed parameters and travel with the
function.  The module is pickled by value, so executors need no copy of it.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INNER, _ABSTAINS = -2, -1


def _matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the arrays of this width, their values (NaN for null), and which rows hold no null."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), width), False)
    rows = np.flatnonzero(fits.to_numpy(zero_copy_only=False))
    flat = column.filter(fits).flatten()
    shape = (len(rows), width)
    complete = flat.is_valid().to_numpy(zero_copy_only=False).reshape(shape).all(axis=1)
    return rows, flat.to_numpy(zero_copy_only=False).reshape(shape), complete


def _offsets(values: np.ndarray) -> np.ndarray:
    """Where each row of a matrix begins once it is flattened, and the end."""
    return np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]


def linear_margins(features: Column, weights: Sequence[Sequence[float]], intercepts: Sequence[float]) -> Column:
    """Array of w . x + b for each model; null where the width differs or a feature is null."""
    by_width: dict[int, list[int]] = {}
    for i, w in enumerate(weights):
        by_width.setdefault(len(w), []).append(i)
    groups = [(width, at, np.array([weights[i] for i in at], np.float64).reshape(len(at), width),
               np.array([intercepts[i] for i in at], np.float64)) for width, at in by_width.items()]
    n_models = len(weights)

    @arrow_udf("array<double>")
    def margins(column: pa.Array) -> pa.Array:
        out = np.zeros((len(column), n_models))
        unknown = np.ones((len(column), n_models), bool)
        for width, at, w, b in groups:
            rows, x, complete = _matrix(column, width)
            # einsum adds up every row alike, whatever the size of its batch.
            out[np.ix_(rows, at)] = np.einsum("ij,kj->ik", x, w) + b
            unknown[np.ix_(rows, at)] = ~complete[:, None]
        return pa.ListArray.from_arrays(pa.array(_offsets(out)), pa.array(out.ravel(), mask=unknown.ravel()))

    return margins(features)


def tree_votes(features: Column, trees: Sequence[dict[int, tuple]], n_classes: int, width: int) -> Column:
    """Array of the number of trees that vote for each class; null where the width differs.

    A tree maps node numbers to (feature, split, left child, right child, leaf
    class) and starts at node 1.  A value goes left when it is at most the
    split; a null goes right.  A tree that reaches a missing or unfinished node
    gives no vote.
    """
    place = {(t, node): i + 1 for i, (t, node) in enumerate((t, node) for t, nodes in enumerate(trees) for node in nodes)}
    feature, child = np.zeros(len(place) + 1, np.int64), np.zeros((len(place) + 1, 2), np.int64)
    split, leaf = np.full(len(place) + 1, np.nan), np.full(len(place) + 1, _ABSTAINS)
    for (t, node), i in place.items():
        f, threshold, left, right, vote = trees[t][node]
        if vote is not None:
            leaf[i] = vote
        elif f is not None and threshold is not None:
            leaf[i] = _INNER
            child[i] = place.get((t, left), 0), place.get((t, right), 0)
            if 0 <= f < width:  # a feature that no row has is null
                feature[i], split[i] = f, threshold
    roots = np.array([place.get((t, 1), 0) for t in range(len(trees))], np.int64)

    @arrow_udf("array<int>")
    def votes(column: pa.Array) -> pa.Array:
        rows, x, _ = _matrix(column, width)
        at = np.tile(roots, len(rows))
        row = np.repeat(np.arange(len(rows)), len(roots))
        walking = np.flatnonzero(leaf[at] == _INNER)
        for _ in range(len(leaf)):  # no path is longer, even if nodes point back
            if not len(walking):
                break
            node = at[walking]
            right = ~(x[row[walking], feature[node]] <= split[node])
            at[walking] = child[node, right.astype(np.int64)]
            walking = walking[leaf[at[walking]] == _INNER]
        vote = leaf[at]
        counts = np.zeros((len(column), n_classes), np.int32)
        given = vote >= 0
        counts[rows] = np.bincount(row[given] * n_classes + vote[given], minlength=len(rows) * n_classes).reshape(len(rows), n_classes)
        missing = np.ones(len(column) + 1, bool)
        missing[rows] = missing[-1] = False
        return pa.ListArray.from_arrays(pa.array(_offsets(counts), mask=missing), pa.array(counts.ravel()))

    return votes(features)
