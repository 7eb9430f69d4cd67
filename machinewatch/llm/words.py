"""Words of whole Arrow batches: boundaries, 64-bit hashes and token ids.

Texts stay in Arrow's own buffers.  NumPy finds the word boundaries of a
batch and hashes every word, so the tokenizers library is asked only for
words it has not met before in this worker.  Invented, rare and misspelt
words are still encoded exactly; they are only encoded once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 20
_PRIME = 0x9E3779B97F4A7C15
SECOND_PRIME = 0xC2B2AE3D27D4EB4F
_MIX = np.uint64(0xD6E8FEB86659FD93)
SLICE_BYTES = 4 << 20
_MARK = "¬"


def _flags(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode("ascii"))] = True
    return table


_SPACE = _flags(" \t\n\x0b\x0c\r")
_STOP = _flags(".,;:!?")
_LETTER = _flags("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_WORD = _flags("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")
_WORD[128:] = True


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column (null: empty) and the offsets of its rows."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    buf = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return buf[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``limit`` bytes, so temporary arrays stay small."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        yield lo, min(hi, n)
        lo = hi


def _wide_spaces(buf: np.ndarray) -> np.ndarray:
    """Positions of the last bytes of white space outside ASCII."""
    found = []
    padded = np.concatenate([buf, np.zeros(2, np.uint8)])
    two = np.flatnonzero(buf == 0xC2)
    found.append(two[np.isin(padded[two + 1], (0x85, 0xA0))] + 1)
    three = np.flatnonzero((buf >= 0xE1) & (buf <= 0xE3))
    if len(three):
        code = (padded[three].astype(np.int32) & 15) << 12 | (padded[three + 1].astype(np.int32) & 63) << 6 \
            | (padded[three + 2] & 63)
        wide = (code == 0x1680) | (code >= 0x2000) & (code <= 0x200A) | np.isin(code, (0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
        found.append(three[wide] + 2)
    return np.concatenate(found)


def chunk_starts(buf: np.ndarray, offsets: np.ndarray, stops: bool = True) -> np.ndarray:
    """Starts of the chunks that byte-pair tokenizers always encode apart.

    A chunk begins where white space follows other text and where a stop
    follows a letter; their split patterns never join text across these
    places.  Every non-empty row begins a chunk.  Without ``stops`` only white
    space divides.
    """
    space = _SPACE[buf]
    before = space.copy()
    before[_wide_spaces(buf)] = True
    begins = np.zeros(len(buf) + 1, bool)
    begins[1:-1] = space[1:] & ~before[:-1]
    if stops:
        letter = _LETTER[buf]
        letter[1:] |= (buf[:-1] == 0xC3) & (buf[1:] != 0x97) & (buf[1:] != 0xB7)
        begins[1:-1] |= _STOP[buf[1:]] & letter[:-1]
    begins[offsets[:-1]] = True
    begins[-1] = False
    return np.flatnonzero(begins)


def word_spans(buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of letters, digits and characters outside ASCII."""
    inside = np.zeros(len(buf) + 2, bool)
    inside[1:-1] = _WORD[buf]
    edge = inside[1:] != inside[:-1]
    starts = inside[1:] & edge
    ends = inside[:-1] & edge
    cuts = offsets[1:-1]
    joined = cuts[inside[cuts] & inside[cuts + 1]]
    starts[joined] = True
    ends[joined] = True
    return np.flatnonzero(starts), np.flatnonzero(ends)


@lru_cache(maxsize=2)
def _powers(prime: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(_BLOCK, prime, np.uint64)
    down = np.full(_BLOCK, pow(prime, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


def span_hashes(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray, prime: int = _PRIME) -> np.ndarray:
    """A 64-bit hash of each span of bytes, the same on every machine.

    Another ``prime`` gives an independent hash.
    """
    up, down = _powers(prime)
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = int(np.searchsorted(ends, base + _BLOCK - 1, "right"))
        if j <= i:
            digest = hashlib.blake2b(buf[base:ends[i]].tobytes(), digest_size=8, key=prime.to_bytes(8, "little")).digest()
            out[i] = int.from_bytes(digest, "little")
            i += 1
            continue
        part = buf[base:ends[j - 1]].astype(np.uint64)
        part += np.uint64(1)
        part *= up[:len(part)]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=sums[1:])
        first = starts[i:j] - base
        out[i:j] = (sums[ends[i:j] - base] - sums[first]) * down[first]
        i = j
    return mix(out)


class HashTable:
    """Row numbers by 64-bit hash, looked up for whole arrays at once."""

    def __init__(self, bits: int = 22):
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.zeros(1 << bits, np.uint64)
        self.rows = np.zeros(1 << bits, np.int32)
        self.used = 0

    def full_after(self, more: int) -> bool:
        return self.used + more > len(self.keys) * 6 // 10

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each hash, or -1."""
        slot = (hashes >> self.shift).astype(np.int64)
        held = self.keys[slot]
        rows = np.where(held == hashes, self.rows[slot], -1)
        open_ = np.flatnonzero((held != hashes) & (held != 0))
        slot = slot[open_]
        while len(open_):
            slot = (slot + 1) & self.mask
            held = self.keys[slot]
            hit = held == hashes[open_]
            rows[open_[hit]] = self.rows[slot[hit]]
            go = ~hit & (held != 0)
            open_, slot = open_[go], slot[go]
        return rows

    def add(self, hashes: np.ndarray, rows: np.ndarray) -> None:
        """Add different hashes that the table does not hold."""
        self.used += len(hashes)
        slot = (hashes >> self.shift).astype(np.int64)
        while len(hashes):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = hashes[free]
            placed = free & (self.keys[slot] == hashes)
            self.rows[slot[placed]] = rows[placed]
            hashes, rows, slot = hashes[~placed], rows[~placed], (slot[~placed] + 1) & self.mask


class BatchTokenizer:
    """Exact token ids of whole batches of texts.

    Holds the ids of the words met so far, up to a fixed number; beyond it
    the store starts anew, which costs time but changes no result.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        for piece, i in vocabulary.items():
            self.n_bytes[i] = len(piece)
        self.keeps_bytes = self.tokenizer.normalizer is None and self._ids(" a\n b") == self._ids(" a") + self._ids("\n b")
        self.mark_id = None
        if not self._ids(" ") and len(self._ids(_MARK)) == 1:
            self.mark_id = self._ids(_MARK)[0]
        self._reset()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _reset(self) -> None:
        self.table = HashTable()
        self.first = np.zeros(1 << 16, np.int64)
        self.count = np.zeros(1 << 16, np.int32)
        self.pool = np.zeros(1 << 18, np.uint32)
        self.n_words = self.n_ids = 0

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has.

        One call encodes many words.  Where every id stands for a known number
        of bytes, the words' lengths cut the result; where white space leaves
        no ids, a rare sign between the words does.  Else each is encoded alone.
        """
        if self.keeps_bytes:
            ids = np.array(self._ids("".join(words)), np.uint32)
            ends = np.cumsum([len(w.encode("utf-8")) for w in words])
            reached = np.cumsum(self.n_bytes[ids])
            at = np.searchsorted(reached, ends)
            if len(ids) and at[-1] < len(ids) and (reached[at] == ends).all():
                return ids, np.diff(at, prepend=-1).astype(np.int32)
        elif self.mark_id is not None and not any(_MARK in w for w in words):
            ids = np.array(self._ids(f" {_MARK} ".join(words)), np.uint32)
            marks = np.flatnonzero(ids == self.mark_id)
            if len(marks) == len(words) - 1:
                return np.delete(ids, marks), (np.diff(np.concatenate([[-1], marks, [len(ids)]])) - 1).astype(np.int32)
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for x in encoded for i in x], np.uint32), np.array([len(x) for x in encoded], np.int32)

    def _learn(self, buf: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        text = buf.tobytes() if len(starts) > 1000 else None
        for lo in range(0, len(starts), 2000):
            spans = zip(starts[lo:lo + 2000].tolist(), ends[lo:lo + 2000].tolist())
            words = [(text[s:e] if text is not None else buf[s:e].tobytes()).decode("utf-8") for s, e in spans]
            ids, counts = self._encode(words)
            rows = np.arange(self.n_words, self.n_words + len(words), dtype=np.int32)
            self.first = _room(self.first, self.n_words + len(words))
            self.count = _room(self.count, self.n_words + len(words))
            self.pool = _room(self.pool, self.n_ids + len(ids))
            self.first[rows] = self.n_ids + np.cumsum(counts) - counts
            self.count[rows] = counts
            self.pool[self.n_ids:self.n_ids + len(ids)] = ids
            self.n_words += len(words)
            self.n_ids += len(ids)
            self.table.add(hashes[lo:lo + 2000], rows)

    def encode(self, buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the rows one after another, and each row's offsets in them."""
        if len(buf) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts = chunk_starts(buf, offsets)
        ends = np.append(starts[1:], len(buf))
        hashes = span_hashes(buf, starts, ends)
        hashes[hashes == 0] = 1
        rows = self.table.find(hashes)
        missing = np.flatnonzero(rows < 0)
        if len(missing):
            _, at = np.unique(hashes[missing], return_index=True)
            if self.table.full_after(len(at)):
                self._reset()
                missing = np.arange(len(hashes))
                _, at = np.unique(hashes, return_index=True)
                while self.table.full_after(len(at)):
                    self.table = HashTable(len(self.table.keys).bit_length())
            new = missing[np.sort(at)]
            self._learn(buf, starts[new], ends[new], hashes[new])
            rows[missing] = self.table.find(hashes[missing])
        counts = self.count[rows]
        total = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        ids = self.pool[np.repeat(self.first[rows] - total[:-1], counts) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]


def put(array: np.ndarray, at: int, values: np.ndarray) -> np.ndarray:
    """Write values at a place, into a larger copy where the array is too short."""
    array = _room(array, at + len(values))
    array[at:at + len(values)] = values
    return array


def _room(array: np.ndarray, size: int) -> np.ndarray:
    if size <= len(array):
        return array
    grown = np.zeros(max(size, 2 * len(array)), array.dtype)
    grown[:len(array)] = array
    return grown


@lru_cache(maxsize=2)
def batch_tokenizer(path: str) -> BatchTokenizer:
    """The tokenizer of this worker process."""
    return BatchTokenizer(path)


def with_end_ids(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``end_id`` after each row's ids."""
    n = len(offsets) - 1
    ends = offsets[1:] + np.arange(n)
    is_end = np.zeros(len(ids) + n, bool)
    is_end[ends] = True
    out = np.empty(len(ids) + n, np.uint32)
    out[ends] = end_id
    out[~is_end] = ids
    return out, np.concatenate([[0], ends + 1])


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Little-endian pieces of one array as an Arrow binary column; ``offsets`` count its items."""
    data = np.ascontiguousarray(data)
    at = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])
