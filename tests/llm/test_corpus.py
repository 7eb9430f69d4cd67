"""The corpus operators on small built tables, against plain Python."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from machinewatch.llm import (embedding_dedup, exact_dedup, language_id, line_dedup, near_dedup, packing, pii, sampling,
                              token_store, url_rules, words)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, length string"
VOCABULARY = ["alpha", "beta,", "Gamma.", "delta", "été", "<|endoftext|>", "don't", "1234", "\n", "\t", "  ", "🙂", "x" * 300]


def random_texts(n: int, seed: int = 0) -> list[str | None]:
    rng = random.Random(seed)
    return [None, "", " ", "\n\n"] + [" ".join(rng.choice(VOCABULARY) for _ in range(rng.choice([1, 5, 60, 900]))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    return random_texts(40) + ["repeated text"] * 3


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with nulls in every column and two columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, None, None, "a", None) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(name: str, text: str | None) -> np.ndarray:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")


def test_packing_holds_every_token_once(docs, texts, empty):
    rows = packing.pack_corpus(docs, tokenizer_file("byte_bpe_50k.json")).collect()
    sequences, pieces = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    total = 0
    for i, text in enumerate(texts):
        ids = token_ids("byte_bpe_50k.json", text)
        total += len(ids)
        assert sum(r.length for r in pieces[i]) == len(ids)
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces[i])
        assert all(r.length == 1024 for r in pieces[i] if r.piece > 0)
    assert len(sequences) <= -(-total // 1024) + 1
    assert packing.pack_corpus(empty, tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_crossover_keeps_every_piece():
    rng = np.random.default_rng(1)
    lengths = rng.integers(300, 700, 200)
    first, second = (packing.evolve(lengths, [], 1024, s) for s in (1, 2))
    child = packing.cross(lengths, first, second, 1024, rng)
    assert child.fill.sum() == lengths.sum() and child.fill.max() <= 1024 and min(child.sequence) >= 0


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    path = str(tmp_path / "tokens")
    token_store.write_tokens(docs, path, tokenizer_file("word_bpe_49k.json"))
    at = 0
    for r in token_store.read_documents(spark, path).orderBy("doc_id").collect():
        ids = token_ids("word_bpe_49k.json", texts[r.doc_id])
        assert (r.start, r.n_tokens, bytes(r.ids)) == (at, len(ids), ids.tobytes())
        at += len(ids)


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5, 5, 1000, 70_000], list(range(0, 90_000, 37))])
def test_elias_fano_selects_every_value(values):
    coded = token_store.EliasFano(token_store.EliasFano.encode(np.array(values, np.int64)))
    assert coded.values().tolist() == values
    assert [coded.select(i) for i in range(len(values))] == values


def test_vector_groups_match_brute_force(spark, empty):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    vectors = [c + rng.normal(size=16) * 0.12 for c in centres for _ in range(12)]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(1000, None, "x"), (1001, [0.0] * 16, None), (1002, [float("nan")] * 16, None), (1003, [None] * 16, None)]
    found = {r.vec_id: r for r in embedding_dedup.vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, a string")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    for i in range(len(vectors)):
        reach, todo = {i}, [i]
        while todo:
            new = set(np.flatnonzero(linked[todo.pop()]).tolist()) - reach
            reach |= new
            todo += new
        assert (found[i].n_links, found[i].component_id) == (linked[i].sum() - 1, min(reach))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(1000, 1004))


@pytest.mark.parametrize("large", [0, 20_000])
def test_groups_of_many_copies_link(spark, large):
    """Pairs of groups at a cosine of 0.97, each of 20 almost equal vectors, beside a large group and many others."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(60_000, 32))
    for i in range(0, 2000, 40):
        one, other = vectors[i] / np.linalg.norm(vectors[i]), vectors[i + 1]
        other = other - (other @ one) * one
        edited = 0.97 * one + np.sqrt(1 - 0.97**2) * other / np.linalg.norm(other)
        vectors[i:i + 40] = np.repeat([one, edited], 20, axis=0) + rng.normal(size=(40, 32)) * 1e-5
    vectors[2000:2000 + large] = vectors[2000] + rng.normal(size=(large, 32)) * 1e-3
    rows = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}))
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.vector_groups(rows).where("vec_id < 2000").collect()}
    assert all(found[i] == (39, i // 40 * 40) for i in range(2000))


def test_lines_go_and_come_back(spark):
    line = "A line that several documents hold, long enough to count"
    rows = [(i, f"own {i}\n  {line.upper() if i % 2 else line} \nend") for i in range(6)] + [(6, None), (7, line + "\n" + line)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = line_dedup.index_lines(docs)
    cleaned = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs, index).collect()}
    assert [cleaned[i].n_dropped for i in range(8)] == [1] * 6 + [0, 0]
    assert cleaned[0].text == "own 0\nend" and cleaned[7].text == rows[7][1] and cleaned[6].n_lines == 1
    fewer = line_dedup.remove_documents(index, spark.createDataFrame([(0,), (1,), (7,)], "doc_id long"))
    left = docs.where("doc_id not in (0, 1, 7)")
    assert line_dedup.drop_repeated_lines(left, fewer).agg(F.sum("n_dropped")).first()[0] == 0
    again = line_dedup.add_documents(fewer, docs.where("doc_id in (0, 1)"))
    assert line_dedup.drop_repeated_lines(docs.where("doc_id <> 7"), again).agg(F.sum("n_dropped")).first()[0] == 5


def test_cuckoo_filter_forgets():
    keys = np.random.default_rng(0).integers(-2**62, 2**62, (2, 5000))
    held = line_dedup.CuckooFilter.sized(5000)
    assert held.add(*keys) and held.holds(*keys).all()
    held.remove(*keys[:, :4000])
    assert held.holds(*keys[:, 4000:]).all() and held.holds(*keys[:, :4000]).mean() < 0.01


def test_language_of_unseen_documents(spark, sf001, empty):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language_id.document_languages(spark, sf001).join(docs, "doc_id").where("held_out")
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()
    profiles = language_id.learn_profiles(docs)
    odd = spark.createDataFrame([(1, None), (2, "12 !?"), (3, "")], "doc_id long, text string")
    assert {r.lang_pred for r in language_id.identify(odd, profiles).collect()} == {"und"}
    assert language_id.identify(odd, language_id.learn_profiles(empty)).count() == 3


def test_documents_without_labels_stay(spark):
    docs = spark.createDataFrame([(0, "Some text", None), (1, "été", None), (2, None, None), (3, "12 !", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {0, 1}


def rows_of(df, columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


@pytest.mark.parametrize("table, query, sql", [
    ("pages", url_rules.page_verdicts, url_rules.VERDICTS_SQL),
    ("documents", exact_dedup.duplicate_documents, exact_dedup.DUPLICATES_SQL)])
def test_matches_sql(spark, sf001, table, query, sql):
    con = duckdb.connect()
    con.execute(f"create view {table} as select * from '{sf001}/{table}.parquet'")
    expected = con.execute(sql)
    columns = [c[0] for c in expected.description]
    assert sorted(expected.fetchall(), key=repr) == sorted(rows_of(query(spark, sf001), columns[:1] + columns[1:]) if table == "documents" else
                                                           [tuple(r[c] for c in columns) for r in query(spark, sf001).collect()], key=repr)


def test_near_duplicates_match_brute_force(spark, empty):
    rng = random.Random(5)
    lexicon = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(3000)]
    base = [[rng.choice(lexicon) for _ in range(150)] for _ in range(20)]
    rows = []
    for words_ in base:
        for changes in (0, 0, 1, 2, 3, 12):
            copy = list(words_)
            for _ in range(changes):
                copy[rng.randrange(150)] = rng.choice(lexicon)
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, None), (901, ""), (902, "two words"), (903, "Two words!")]
    runs = {i: collections.Counter(zip(*[t.split()[j:] for j in range(5)])) for i, t in rows[:-4]}
    group = {i: i for i in runs}
    for i in runs:
        for j in range(i):
            shared = (runs[i] & runs[j]).total()
            if shared >= 0.8 * (runs[i].total() + runs[j].total() - shared) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == group | {900: 900, 901: 901, 902: 902, 903: 902}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_duplicates_within_a_template_family(spark):
    """Texts alike at 0.71 by their template, each with one partner at 0.82."""
    rng = random.Random(4)
    template = [f"w{i}" for i in range(304)]
    texts = []
    for i in range(300):
        places = rng.sample(range(5, 299, 6), 8)
        for chosen in (places[:5], places[3:]):
            texts.append([f"n{i}x{j}" if j in chosen else w for j, w in enumerate(template)])
    runs = [set(zip(*[t[j:] for j in range(5)])) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            shared = len(runs[i] & runs[j])
            if shared >= 0.8 * (len(runs[i]) + len(runs[j]) - shared) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(docs).collect()}
    assert [found[i] for i in range(len(texts))] == group and len(set(group)) > 100


def test_samples_are_different_and_decode(docs, texts):
    model = tokenizer_file("piece_bpe_32k.model")
    samples = sampling.sample_segmentations(docs, model, k=3)
    rows = samples.collect()
    assert len({(r.doc_id, bytes(r.ids)) for r in rows}) == len(rows) and {r.doc_id for r in rows} == set(range(len(texts)))
    assert all(r.text == (texts[r.doc_id] or "") for r in sampling.decode(samples, model).collect())


def test_second_sample_follows_the_distribution_without_the_first():
    lattices = sampling.WordLattices(sampling.Pieces(tokenizer_file("piece_bpe_32k.model")))
    buf, offsets = words.text_buffers(pa.array([" the cat"] * 3000))
    found = sampling.sample_rows(lattices, buf, offsets, np.arange(3000, dtype=np.uint64) * np.uint64(7919), 3)
    estimate = sum(np.exp(log_prob) / inclusion for _, _, _, log_prob, _, inclusion in found)
    assert estimate.mean() == pytest.approx(1, abs=0.02)  # inclusion scores make sums over samples unbiased


# Personal data made up for the test.
PERSONAL = ["ann@mail.example.com", "10.0.0.255", "10.0.0.256", "4111 1111 1111 1111", "4111 1111 1111 1112", "+1 (555) 123-4567", "@", ".", "+", "é", "a" * 50]


def test_personal_data_matches_plain_regexes(spark, empty):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choice(PERSONAL) + rng.choice(["", " ", "\n"]) for _ in range(rng.randrange(25)))) for i in range(300)] + [(300, None)]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind: str, match: str) -> bool:
        digits = [int(d) for d in re.sub("[^0-9]", "", match)]
        if kind == "card":
            checked = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
            return 16 <= len(digits) <= 19 and sum(checked) % 10 == 0
        return kind == "email" or kind == "phone" and 8 <= len(digits) <= 15 or kind == "ip" and all(int(p) <= 255 for p in match.split("."))

    found = {r.doc_id: r.base for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    for i, text in rows:
        assert found[i] == ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in patterns.items() for m in re.finditer(p, text or "") if valid(k, m[0]))
    assert pii.find_personal_data(empty).count() == 0
    safe = pii.redact(spark.createDataFrame([(1, "é ann@mail.example.com, +1 (555) 123-4567!"), (2, None)], "doc_id long, text string"))
    assert {r.doc_id: r.text for r in safe.collect()} == {1: "é [EMAIL], [PHONE]!", 2: None}


def test_equal_texts_keep_the_largest_id(docs, texts, empty):
    found = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs).collect()}
    assert [found[len(texts) - k].keep_id for k in (1, 2, 3)] == [len(texts) - 1] * 3
    assert found[0].keep_id == 1 and found[0].text_sha256 == hashlib.sha256(b"").hexdigest()
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_hosts_of_very_many_labels(spark):
    host = "a." * 20_000 + "example.org"
    pages = spark.createDataFrame([(i, f"http://{host}{path}") for i, path in enumerate(["/es/x", "/", ""])] + [(3, "http://org/")], "page_id long, url string")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    assert {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()} == {
        0: ("example.org/es/", "block"), 1: ("org/", "allow"), 2: (None, "allow"), 3: ("org/", "allow")}


def test_verdict_of_each_rule(spark, tmp_path):
    urls = ["http://a.org/x", "http://example.org/es/x", "http://www.example.org/en/12", "http://example.org/en/2",
            "http://a.com/fr/x", "http://a.com/de/x", "http://a.com/x"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    expected = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"),
                ("com/fr/", "allow"), ("com/de/", "block"), (None, "allow")]
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.page_verdicts(spark, str(tmp_path)).collect()}
    assert found == dict(enumerate(expected))
    judged = duckdb.sql(url_rules.VERDICTS_SQL.replace("FROM pages", f"FROM '{tmp_path}/pages.parquet/*.parquet'")).fetchall()
    assert {page: (rule, verdict) for page, _, _, rule, verdict in judged} == found
