"""Sampled segmentations of texts without replacement, and decoding.

All segmentations of a text into pieces of a SentencePiece model form a
lattice.  A perturbed A-star search returns the ``k`` segmentations with the
largest Gumbel-perturbed log-probability, which is a sample without
replacement: it follows the best path and keeps, for every piece chosen on the
way, the perturbed value of all paths that would have chosen another one.
Pieces never join text across a space, so the lattice of a text is a chain of
small word lattices, which are built once per distinct word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from machinewatch.llm import words

SAMPLES = 2
EDGES_HELD = 7_000_000  # 17 bytes each
_SLICE = 1 << 18
_LEARNT_AT_ONCE = 1 << 16
_SAMPLED = "doc_id long, sample int, ids binary, log_prob double, score double, inclusion double"


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, one range after another."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


def uniform(keys: np.ndarray) -> np.ndarray:
    return ((words.mix(keys) >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def salt(*numbers: int) -> np.uint64:
    total = 0
    for n in numbers:
        total = (total + n + 1) * 0x9E3779B97F4A7C15 % (1 << 64)
    return np.uint64(total)


class Pieces:
    """The pieces of a SentencePiece model: their bytes, ids and log-probabilities.

    Piece probabilities follow Zipf's law over the model's merge order.  Bytes
    without a piece of their own use the model's byte pieces.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        self.surface = [b""] * n
        self.byte_ids = np.zeros(256, np.int64)
        normal = []
        for i in range(n):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:-1], 16)
                self.byte_ids[value], self.surface[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                piece = model.id_to_piece(i).replace("▁", " ")
                self.surface[i] = piece.encode("utf-8")
                if " " not in piece.lstrip(" "):  # no piece may join two words
                    normal.append(i)
        scores = np.array([model.get_score(i) for i in range(n)])
        self.log_prob = np.full(n, -np.log(2.0 * n))
        self.log_prob[normal] = -np.log(2.0 + np.argsort(np.argsort(-scores[normal])))
        held = b"".join(self.surface[i] for i in normal)
        ends = np.cumsum([len(self.surface[i]) for i in normal])
        starts = np.concatenate([[0], ends[:-1]])
        self.longest = max((len(self.surface[i].decode("utf-8")) for i in normal), default=1)
        self.table = words.HashTable(18)
        hashes = words.span_hashes(np.frombuffer(held, np.uint8), starts, ends)
        _, first = np.unique(hashes, return_index=True)
        self.table.add(hashes[first], np.array(normal, np.int32)[first])
        self.lengths = np.array([len(s) for s in self.surface])
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(self.surface), np.uint8)


class WordLattices:
    """Lattices of the words met so far, as flat arrays of nodes and edges.

    A node is a character; its edges are the pieces that begin there, with the
    probability of each given that the path reached the node.  Before the edges
    held would exceed ``EDGES_HELD`` the store starts anew, which costs time
    but changes no result.
    """

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.reset()

    def reset(self) -> None:
        self.table = words.HashTable(20)
        self.n_words = self.n_nodes = self.n_edges = self.n_bytes = 0
        self.root = np.zeros(1 << 16, np.int32)
        self.first = np.zeros(1 << 18, np.int32)
        kinds = {"upto": np.float32, "next": np.int32, "log": np.float32, "id": np.int32, "size": np.uint8}
        self.edges = {name: np.zeros(1 << 20, kind) for name, kind in kinds.items()}
        self.pool = np.arange(len(self.pieces.surface))

    def roots(self, buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First node of every word of the rows, and each row's first word."""
        starts = words.chunk_starts(buf, offsets, stops=False)
        ends = np.append(starts[1:], len(buf))
        hashes = words.span_hashes(buf, starts, ends)
        hashes[hashes == 0] = 1
        found = self.table.find(hashes)
        new = self._first_of(hashes, found)
        edges_per_byte = self.n_edges / self.n_bytes if self.n_bytes else 5
        if self.n_words and self.n_edges + edges_per_byte * (ends[new] - starts[new]).sum() > EDGES_HELD:
            self.reset()
            found = self.table.find(hashes)
            new = self._first_of(hashes, found)
        if len(new):
            while self.table.full_after(len(new)):
                old, self.table = self.table, words.HashTable(len(self.table.keys).bit_length())
                self.table.add(old.keys[old.keys != 0], old.rows[old.keys != 0])
            self.table.add(hashes[new], np.arange(self.n_words, self.n_words + len(new), dtype=np.int32))
            size = np.concatenate([[0], np.cumsum(ends[new] - starts[new])])
            for lo, hi in words.row_slices(size, _LEARNT_AT_ONCE):
                self._learn(buf, starts[new[lo:hi]], ends[new[lo:hi]])
            self.n_bytes += int(size[-1])
            missing = found < 0
            found[missing] = self.table.find(hashes[missing])
        return self.root[found], np.searchsorted(starts, offsets)

    @staticmethod
    def _first_of(hashes: np.ndarray, found: np.ndarray) -> np.ndarray:
        """The first place of every hash that was not found."""
        missing = np.flatnonzero(found < 0)
        return missing[np.unique(hashes[missing], return_index=True)[1]]

    def _learn(self, buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        held = buf[ranges(starts, ends - starts)]
        word_end = np.cumsum(ends - starts)
        at = np.flatnonzero((held & 0xC0) != 0x80)  # characters
        word = np.searchsorted(word_end, at, "right")
        last = np.searchsorted(at, word_end)[word]  # one past the word's last character
        bound = np.append(at, len(held))
        node = np.arange(len(at))
        source, target, piece = [], [], []
        single = np.zeros(len(at), bool)
        for length in range(1, self.pieces.longest + 1):
            inside = node[node + length <= last]
            ids = self.pieces.table.find(words.span_hashes(held, bound[inside], bound[inside + length]))
            hit = ids >= 0
            source.append(inside[hit]), target.append(inside[hit] + length), piece.append(ids[hit].astype(np.int64))
            if length == 1:
                single[inside[hit]] = True
        alone = node[~single]  # characters written as bytes
        size = np.concatenate([np.ones(sum(map(len, piece)), np.int64), bound[alone + 1] - bound[alone]])
        first_id = len(self.pool) + np.cumsum(size[len(size) - len(alone):]) - size[len(size) - len(alone):]
        self.pool = np.concatenate([self.pool, self.pieces.byte_ids[held[ranges(bound[alone], bound[alone + 1] - bound[alone])]]])
        source, target = np.concatenate([*source, alone]), np.concatenate([*target, alone + 1])
        log = np.concatenate([self.pieces.log_prob[np.concatenate(piece)], size[len(size) - len(alone):] * self.pieces.log_prob[self.pieces.byte_ids[0]]])
        piece = np.concatenate([*piece, first_id])
        left = last - node  # characters up to the word's end
        longest = self.pieces.longest
        order = np.argsort((left[source] * len(at) + source) * (longest + 1) + longest - (target - source))  # last nodes first, longest piece first
        source, target, piece, size, log = (x[order] for x in (source, target, piece, size, log))
        begins = np.flatnonzero(np.diff(source, prepend=-1))
        mass = np.zeros(len(at) + 1)
        level = np.flatnonzero(np.diff(left[source[begins]], prepend=0))
        ends_here = target == last[source]
        for a, b in zip(level, np.append(level[1:], len(begins))):
            lo, hi = begins[a], begins[b] if b < len(begins) else len(source)
            value = log[lo:hi] + np.where(ends_here[lo:hi], 0.0, mass[target[lo:hi]])
            log[lo:hi] = value
            mass[source[begins[a:b]]] = np.logaddexp.reduceat(value, begins[a:b] - lo)
        log -= mass[source]
        share = np.exp(log)
        sums = np.cumsum(share)
        count = np.diff(np.append(begins, len(source)))
        upto = sums - np.repeat(sums[begins] - share[begins], count)
        upto[begins + count - 1] = 2.0
        log[begins[count == 1]] = 0.0
        first = np.empty(len(at), np.int64)
        first[source[begins]] = self.n_edges + begins
        new = {"upto": upto, "next": np.where(ends_here, -1, self.n_nodes + target), "log": log, "id": piece, "size": size}
        for name, values in new.items():
            self.edges[name] = words.put(self.edges[name], self.n_edges, values)
        self.root = words.put(self.root, self.n_words, self.n_nodes + np.searchsorted(at, word_end - (ends - starts)))
        self.first = words.put(self.first, self.n_nodes, first)
        self.n_words += len(starts)
        self.n_nodes += len(at)
        self.n_edges += len(source)

    def siblings(self, edge: int) -> tuple[int, int]:
        """First and last but one place of the edges that leave the same node."""
        upto = self.edges["upto"]
        before = np.flatnonzero(upto[max(0, edge - self.pieces.longest - 1):edge] == 2.0)
        lo = max(0, edge - self.pieces.longest - 1) + before[-1] + 1 if len(before) else 0
        return lo, edge + int(np.argmax(upto[edge:edge + self.pieces.longest + 2] == 2.0)) + 1

    def walk(self, nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Random paths from the nodes to their words' ends: all edges in order, and each path's number of edges."""
        upto, following = self.edges["upto"], self.edges["next"]
        active, node, steps = np.flatnonzero(nodes >= 0), nodes[nodes >= 0], []
        count = np.zeros(len(nodes), np.int64)
        while len(active):
            u = uniform(keys[active] + salt(len(steps)))
            edge = self.first[node]
            more = np.flatnonzero(u > upto[edge])
            while len(more):
                edge[more] += 1
                more = more[u[more] > upto[edge[more]]]
            steps.append((active, edge))
            count[active] += 1
            node = following[edge]
            active, node = active[node >= 0], node[node >= 0]
        place = np.cumsum(count) - count
        out = np.empty(count.sum(), np.int64)
        for i, (paths, edge) in enumerate(steps):
            out[place[paths] + i] = edge
        return out, count


def _truncated(location: np.ndarray, limit: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Gumbel values at a location, given that they lie below a limit."""
    with np.errstate(all="ignore"):
        value = location - np.log(np.exp(location - limit) - np.log(u))
    return np.where(np.isneginf(location), -np.inf, value)


def sample_rows(lattices: WordLattices, buf: np.ndarray, offsets: np.ndarray, seeds: np.ndarray, k: int) -> list[tuple]:
    """The ``k`` best perturbed segmentations of each row.

    Returns, per sample, the rows that have one, their edges, the edges per
    row, log-probabilities, perturbed scores and inclusion probabilities.
    """
    root, first_word = lattices.roots(buf, offsets)
    n, edge = len(offsets) - 1, lattices.edges
    n_words = np.diff(first_word)
    word_key = np.repeat(seeds, n_words) + (np.arange(len(root)) - np.repeat(first_word[:-1], n_words)).astype(np.uint64) * salt(1)
    paths: list[dict] = []
    everyone = np.arange(n)
    score = -np.log(-np.log(uniform(seeds + salt(2))))
    rows, prefix = everyone, None
    for s in range(k):
        fresh, per_word = lattices.walk(root, word_key + salt(3, s))
        to_word = np.concatenate([[0], np.cumsum(per_word)])
        if s == 0:
            edges, count, changed = fresh, to_word[first_word[1:]] - to_word[first_word[:-1]], np.zeros(n, np.int64)
            excluded = [[] for _ in range(n)]
            words_of = np.repeat(np.arange(len(root)), per_word)
        else:
            path, place = prefix
            forced, nodes, excluded = [], [], []
            for r, p, j in zip(rows, path, place):
                old = paths[p]
                e = old["edges"][old["start"][r] + j]
                out = [*(old["excluded"][r] if j == old["changed"][r] else []), e]
                lo, hi = lattices.siblings(int(e))
                chance = np.exp(edge["log"][lo:hi].astype(np.float64))
                chance[np.array(out) - lo] = 0
                total = np.cumsum(chance)
                u = uniform(seeds[r:r + 1] + salt(4, s))[0] * total[-1]
                forced.append(lo + min(int(np.searchsorted(total, u, "right")), int(np.flatnonzero(chance)[-1])))
                excluded.append(out)
            forced = np.array(forced, np.int64)
            rest, n_rest = lattices.walk(edge["next"][forced], seeds[rows] + salt(5, s))
            word = np.array([paths[p]["words"][paths[p]["start"][r] + j] for r, p, j in zip(rows, path, place)], np.int64)
            tail = to_word[word + 1]
            n_tail = to_word[first_word[rows + 1]] - tail
            sources = [p["edges"] for p in paths] + [forced, rest, fresh]
            names = [p["words"] for p in paths] + [word, np.repeat(word, n_rest), np.repeat(np.arange(len(root)), per_word)]
            base = np.concatenate([[0], np.cumsum([len(x) for x in sources])])
            old_start = np.array([paths[p]["start"][r] for r, p in zip(rows, path)], np.int64)
            begin = np.stack([base[path] + old_start, base[-4] + np.arange(len(rows)),
                              base[-3] + np.cumsum(n_rest) - n_rest, base[-2] + tail], axis=1).ravel()
            length = np.stack([place, np.ones(len(rows), np.int64), n_rest, n_tail], axis=1).ravel()
            taken = ranges(begin, length)
            edges, words_of = np.concatenate(sources)[taken], np.concatenate(names)[taken]
            count = length.reshape(-1, 4).sum(axis=1)
            full = np.zeros(n, np.int64)
            full[rows] = count
            changed = np.full(n, -1)
            changed[rows] = place
            by_row = dict(zip(rows.tolist(), excluded))
            excluded, count = [by_row.get(r, []) for r in range(n)], full
        start = np.cumsum(count) - count
        owner = np.repeat(everyone, count)
        chosen = edge["log"][edges].astype(np.float64)
        sums = np.concatenate([[0.0], np.cumsum(chosen)])
        before = sums[:-1] - sums[start][owner]
        with np.errstate(divide="ignore"):
            other = np.log(-np.expm1(np.minimum(chosen, 0)))
        for r in rows if s else ():
            at = start[r] + changed[r]
            left = 1 - np.exp(edge["log"][[*excluded[r], edges[at]]].astype(np.float64)).sum()
            other[at] = np.log(left) if left > 1e-6 else -np.inf
        frontier = _truncated(before + other, score[owner], uniform(seeds[owner] + (np.arange(len(edges)) - start[owner]).astype(np.uint64) * salt(6) + salt(7, s)))
        if s:
            frontier[np.arange(len(edges)) < (start + changed)[owner]] = -np.inf  # held by the path it left
            for r, p, j in zip(rows, *prefix):
                paths[p]["frontier"][paths[p]["start"][r] + j] = -np.inf
        paths.append({"edges": edges, "words": words_of, "start": start, "count": count, "frontier": frontier, "changed": changed,
                      "excluded": excluded, "rows": rows, "score": score.copy(), "log_prob": (sums[start + count] - sums[start])[rows]})
        best, at, of = np.full(n, -np.inf), np.zeros(n, np.int64), np.zeros(n, np.int64)
        for i, p in enumerate(paths):
            some = np.flatnonzero(p["count"])
            if len(some):
                top = np.maximum.reduceat(p["frontier"], p["start"][some])
                better = top > best[some]
                best[some[better]], of[some[better]] = top[better], i
        rows = np.flatnonzero(np.isfinite(best))
        for r in rows:
            p = paths[of[r]]
            at[r] = np.argmax(p["frontier"][p["start"][r]:p["start"][r] + p["count"][r]])
        prefix, score = (of[rows], at[rows]), best
    out = []
    for p in paths:
        with np.errstate(over="ignore"):
            inclusion = -np.expm1(-np.exp(np.minimum(p["log_prob"] - score[p["rows"]], 700)))
        out.append((p["rows"], p["edges"], p["count"][p["rows"]], p["log_prob"], p["score"][p["rows"]], inclusion))
    return out


@lru_cache(maxsize=1)
def _lattices(path: str) -> WordLattices:
    return WordLattices(Pieces(path))


def _texts(pieces: Pieces, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The texts of rows of ids, without the space put before each."""
    size = pieces.lengths[ids]
    ends = np.concatenate([[0], np.cumsum(size)])[offsets]
    data = pieces.bytes[ranges(pieces.offsets[ids], size)].tobytes()
    return pa.array([data[a + 1:b].decode("utf-8") for a, b in zip(ends[:-1], ends[1:])], pa.string())


def sample_segmentations(docs: DataFrame, model: str, k: int = SAMPLES, seed: int = 0, texts: bool = False) -> DataFrame:
    """Up to ``k`` different segmentations of each document's whole text.

    Returns per document and sample (from 0): ids as little-endian unsigned
    32-bit integers, log_prob, the perturbed score, and inclusion, the
    probability that a sample of this size holds the segmentation.  The draw
    depends on doc_id, text and ``seed`` alone.  As in SentencePiece, a space is
    put before the text.  A text with fewer segmentations gives fewer rows; a
    null or empty one gives one.  Null and repeated doc_ids are documents like
    others; other columns are ignored.  With ``texts`` column text holds what the
    ids of each sample decode to.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = _lattices(model)
        names = ["doc_id", "sample", "ids", "log_prob", "score", "inclusion", *(["text"] if texts else [])]
        for batch in batches:
            buf, offsets = words.text_buffers(batch.column(2))
            seeds = batch.column(1).to_numpy().astype(np.uint64)
            for lo, hi in words.row_slices(offsets, _SLICE):
                at = offsets[lo:hi + 1]
                found = sample_rows(lattices, buf[at[0]:at[-1]], at - at[0], seeds[lo:hi], k)
                for s, (rows, edges, count, log_prob, score, inclusion) in enumerate(found):
                    size = lattices.edges["size"][edges].astype(np.int64)
                    ids = lattices.pool[ranges(lattices.edges["id"][edges], size)].astype("<u4")
                    ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(count)])]
                    columns = [batch.column(0).take(pa.array(rows + lo)), pa.array(np.full(len(rows), s, np.int32)),
                               words.binary_column(ids, ends), pa.array(log_prob), pa.array(score), pa.array(inclusion)]
                    if texts:
                        columns.append(_texts(lattices.pieces, ids, ends))
                    yield pa.RecordBatch.from_arrays(columns, names=names)

    text = F.concat(F.lit(" "), F.coalesce(F.col("text").cast("string"), F.lit("")))
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", text, F.lit(seed)), text).mapInArrow(run, _SAMPLED + (", text string" if texts else ""))


def decode(samples: DataFrame, model: str) -> DataFrame:
    """Replace column ids by the text it stands for."""
    kept = [c for c in samples.columns if c != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _lattices(model).pieces
        for batch in batches:
            column = batch.column(0)
            at = np.concatenate([[0], np.cumsum(pc.binary_length(column).to_numpy().astype(np.int64))])
            for lo, hi in words.row_slices(at, _SLICE):
                joined = np.frombuffer(b"".join(column.slice(lo, hi - lo).to_pylist()), "<u4")
                found = _texts(pieces, joined, (at[lo:hi + 1] - at[lo]) // 4)
                yield pa.RecordBatch.from_arrays([*(c.slice(lo, hi - lo) for c in batch.columns[1:]), found],
                                                 names=[*kept, "text"])

    schema = samples.drop("ids").schema.add("text", "string")
    return samples.select("ids", *kept).mapInArrow(run, schema)


def sampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled segmentations of every document, with a checksum of the ids and of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    samples = sample_segmentations(spark.read.parquet(f"{data_dir}/documents.parquet"), model, texts=True)
    return samples.select("doc_id", "sample", "log_prob", "score", "inclusion", F.expr("octet_length(ids) div 4").alias("n_pieces"),
                          F.crc32("ids").alias("ids_crc32"), F.sha2("text", 256).alias("text_sha256"))
