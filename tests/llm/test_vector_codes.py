"""Vector codes against a plain version that compares every vector with every entry."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from machinewatch.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows):
    """The codes by exhaustive comparison, one vector at a time."""
    kept = [(i, [math.floor(1024 * x) for x in v], label) for i, v, label, _ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // 4
    parts = {i: [v[p * width:(p + 1) * width] for p in range(4)] for i, v, _ in kept}
    books = [[parts[i][p] for i in sorted(parts)[:256]] for p in range(4)]

    def assign(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(books[p]))

    for _ in range(4):
        members = [{} for _ in range(4)]
        for i in parts:
            for p in range(4):
                members[p].setdefault(assign(p, parts[i][p])[1], []).append(parts[i][p])
        for p in range(4):
            for k, group in members[p].items():
                books[p][k] = [sum(column) // len(group) for column in zip(*group)]
    found = {i: [assign(p, parts[i][p]) for p in range(4)] for i in parts}
    errors = {i: sum(e for e, _ in found[i]) for i in parts}
    labels = {i: label for i, _, label in kept}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {(i, "".join(f"{k:02x}" for _, k in found[i]), errors[i],
             sum(errors[j] for j in parts if labels[j] == labels[i]), digest) for i in parts}


def test_codes_equal_exhaustive_comparison(spark):
    random = np.random.default_rng(3)
    centres = random.normal(0, 0.3, (20, 8))
    rows = [(i, [float(np.float32(round(x, 2))) for x in centres[i % 20] + random.normal(0, 0.05, 8)],
             None if i % 7 == 0 else i % 3, "x") for i in range(600)]
    rows += [(700, None, 1, "x"), (701, [0.1] * 7 + [None], 1, "x"), (702, [0.1] * 7 + [float("nan")], 1, "x"),
             (703, [float("inf")] * 8, None, "x"), (704, rows[5][1], 2, "x"), (705, [0.0] * 8, 2, "x")]
    found = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(found) == 602
    assert {tuple(r) for r in found} == plain_codes(rows)


def test_tree_finds_the_lowest_nearest_entry():
    random = np.random.default_rng(5)
    for spread in (3, 40, 1 << 26):  # many ties, few ties, and sums beyond 53 bits
        book = random.integers(-spread, spread + 1, (256, 4))
        queries = np.concatenate([random.integers(-spread, spread + 1, (500, 4)), book])
        squares = vector_codes.squared_distances(queries, book)
        assert squares[17, 5] == sum((int(a) - int(b)) ** 2 for a, b in zip(queries[17], book[5]))
        index, error = vector_codes.nearest(book, vector_codes.grow(book), queries)
        assert (index == squares.argmin(axis=1)).all() and (error == squares.min(axis=1)).all()


def test_small_and_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_codes.compress(empty).collect() == []
    assert vector_codes.compress(spark.createDataFrame([(1, None, 1, "x")], SCHEMA)).collect() == []
    rows = [(1, [0.5] * 6, 1, "x"), (2, [0.5] * 6, 1, "x"), (3, [1.0] * 5, 1, "x"), (4, [1e30] * 6, None, "x")]
    found = {r.vec_id: r for r in vector_codes.compress(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(found) == [1, 2, 4]
    assert found[1].code == found[2].code == "00000000" and found[1].error == 0
