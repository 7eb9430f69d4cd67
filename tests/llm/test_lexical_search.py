"""Ranked search against SQL and on odd rows."""

from __future__ import annotations

import duckdb

from machinewatch.llm import lexical_search

DOCS = "doc_id long, text string, rank int"
ITEMS = "item_id long, text string, score int"


def expected(docs, items):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.execute("CREATE TABLE benchmark (item_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", [d[:2] for d in docs])
    con.executemany("INSERT INTO benchmark VALUES (?, ?)", [i[:2] for i in items])
    return sorted(con.execute(lexical_search.RANKS_SQL).fetchall())


def test_ranks_equal_sql_on_the_tables(spark, sf001):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf001}/{name}.parquet'")
    found = lexical_search.ranked_documents(spark, sf001)
    assert sorted(tuple(r) for r in found.collect()) == sorted(con.execute(lexical_search.RANKS_SQL).fetchall())


def test_odd_rows_and_blocks(spark):
    docs = [(i, f"Common words, número {i % 7} and w{i}", 0) for i in range(200)]
    docs += [(300, None, 0), (301, "", 0), (302, "ÉTÉ été Été" * 50, 0), (303, "common " * 40_000, 0), (304, "...", 0)]
    items = [(1, "common COMMON w5 w6", 0), (2, "été", 0), (3, None, 0), (4, "never seen", 0), (5, "and número 3", 0), (6, "É", 0)]
    rows, asked = spark.createDataFrame(docs, DOCS).repartition(6), spark.createDataFrame(items, ITEMS)
    want = expected(docs, items)
    assert any(r[0] == 2 for r in want)
    assert sorted(tuple(r) for r in lexical_search.search(rows, asked).collect()) == want
    # Blocks of a few characters give the same ranks as one index.
    assert sorted(tuple(r) for r in lexical_search.search(rows, asked, block_chars=10).collect()) == want


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 0), (1, "a b", 0), (None, "a", 0), (2, "b", 0)], DOCS)
    items = spark.createDataFrame([(1, "a", 0), (1, "a", 0)], ITEMS)
    found = lexical_search.search(docs, items).collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in sorted(found, key=lambda r: r.rank)] == [(1, 1, 1), (1, 2, 1)]
    assert lexical_search.search(docs.where("false"), items).collect() == []
    assert lexical_search.search(docs, items.where("false")).collect() == []
