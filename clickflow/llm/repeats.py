"""Remove long passages that occur more than once, with suffix trees split over the cluster.

A suffix is the text from one word on.  In a suffix tree, every inner node at a depth of
``window`` words or more is a repeated passage, so the tree is only needed to that depth, and
only where suffixes meet.  The suffixes are split into groups that each fit into memory:

* The key of a suffix is an eight-word part of its first ``window`` words, the one with the
  smallest hash.  Equal windows have equal keys, so a repeat never crosses groups, and
  neighbouring suffixes mostly share their key, so they travel as one piece of text.
* Keys that occur once are counted out first: their suffixes meet no others.
* A key with more pieces than a task should hold is made longer, up to the whole window.  Then a
  group is a single node of the tree.
* Copies of a piece that meet within a task are settled there, and only one goes on to its
  group.  So a passage found in very many documents arrives at most once per task.

Within a group the suffixes are sorted, which lays the tree's leaves side by side, and
neighbours that agree over the whole window hang from a common deep node.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clickflow.llm.common import keep_table

#: Words of the part that makes a suffix's first key.
PART = 8
#: Pieces that one group may hold before its key is made longer.
GROUP_PIECES = 5_000
#: Pieces that a task remembers to settle copies; the memory starts anew when it is full.
REMEMBERED_PIECES = 1_000_000
#: Largest filter over a set of keys: 2**30 bits are 128 MB.  Filters only save work.
MOST_FILTER_BITS = 30
_PLACE = np.uint64((1 << 28) - 1)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Bytes that are hashed together, give or take a word.
_CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
#: A fixed 64-bit number for each byte value.
_BYTE_NUMBERS = np.cumprod(np.full(256, 0xD1342543DE82EF95, np.uint64)) ^ (np.arange(256, dtype=np.uint64) << np.uint64(32))


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").split()


@cache
def _powers(log2_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    size, inverse = 1 << log2_size, pow(_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, base, np.uint64)])) for base in (_BASE, inverse))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, computed over all its bytes at once.

    Running sums of the bytes' numbers, weighted by place, give each word's polynomial as a
    difference, which the inverse power moves to place 0.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    found, at = [np.zeros(0, np.uint64)], 0
    while at < len(raw):
        end = at + _CHUNK
        if end < len(raw):  # up to the next blank
            blank = _SPACE[raw[end:]]
            end = end + int(blank.argmax()) if blank.any() else len(raw)
        part = raw[at:end]
        at = end
        edges = np.flatnonzero(np.diff(_SPACE[part], prepend=True, append=True))
        powers, inverse = _powers(max(12, len(part).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_NUMBERS[part] * powers[:len(part)], out=sums[1:])
        found.append((sums[edges[1::2]] - sums[edges[::2]]) * inverse[edges[::2]])
    hashes = np.concatenate(found)
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def suffix_runs(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring suffixes that share their key: (first, end, key) of each run."""
    if len(hashes) < window:
        none = np.zeros(0, np.int64)
        return none, none, none
    parts = hashes
    for step, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9)):
        parts = parts[:-step] * np.uint64(factor) + parts[step:]
    parts = (parts ^ (parts >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    smallest = (parts & ~_PLACE) | np.arange(len(parts), dtype=np.uint64)
    span, width = window - PART + 1, 1
    while 2 * width <= span:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    if width < span:
        smallest = np.minimum(smallest[:width - span], smallest[span - width:])
    place = (smallest & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return first, np.append(first[1:], len(place)), parts[place[first]].view(np.int64)


@dataclass
class KeyFilter:
    """A set of keys as one bit for each slot.

    Some keys outside the set pass too, but the same ones in every task.
    """

    bits: np.ndarray
    log2_bits: int

    @staticmethod
    def slots(keys: np.ndarray, log2_bits: int) -> np.ndarray:
        return (keys.view(np.uint64) >> np.uint64(64 - log2_bits)).astype(np.int64)

    def select(self, keys: np.ndarray) -> np.ndarray:
        slots = self.slots(keys, self.log2_bits)
        return (self.bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def filter_of(keys: DataFrame) -> KeyFilter:
    """A filter that all of ``keys`` (key) pass.  Its size is bounded, whatever their number."""
    log2_bits = min(MOST_FILTER_BITS, max(16, (16 * keys.count()).bit_length()))

    def fill(part: pd.DataFrame) -> pd.DataFrame:
        slots = KeyFilter.slots(part["key"].to_numpy(), log2_bits)
        own = 1 << (log2_bits - 8)
        bits = np.zeros(own, bool)
        bits[slots & (own - 1)] = True
        return pd.DataFrame({"slice": [slots[0] >> (log2_bits - 8)], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    # Each of 256 slices of the filter is filled in one task; its size does not grow with the data.
    slices = keys.groupBy(F.shiftrightunsigned("key", 56)).applyInPandas(fill, "slice long, bits binary")
    bits = np.zeros(1 << (log2_bits - 3), np.uint8)
    own = len(bits) >> 8
    for row in slices.toLocalIterator():
        bits[row.slice * own:(row.slice + 1) * own] = np.frombuffer(row.bits, np.uint8)
    return KeyFilter(bits, log2_bits)


def find_repeated_keys(texts: DataFrame, window: int) -> tuple[KeyFilter, KeyFilter]:
    """Count the key of every run of suffixes over all ``texts`` (text).

    Returns the keys that occur more than once and those with very many pieces.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                found = [suffix_runs(word_hashes(t.as_py()), window)[2] for t in batch.column(0).slice(at, 1000)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found), pa.int64())], ["key"])

    counted = texts.select("text").mapInArrow(keys, "key long").groupBy("key").count().where("count > 1")
    repeated = keep_table(texts.sparkSession, counted, "repeated-keys")
    return filter_of(repeated.select("key")), filter_of(repeated.where(F.col("count") > GROUP_PIECES).select("key"))


#: key groups pieces; words holds four bytes for each word that a piece's suffixes need.
PIECE = pa.schema([("key", pa.int64()), ("doc", pa.int64()), ("start", pa.int32()), ("stop", pa.int32()),
                   ("words", pa.binary())])
PASSAGE = pa.schema([("doc", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


class PieceCutter:
    """Cuts texts into pieces of suffixes that may meet others, and settles the copies it sees."""

    def __init__(self, repeated: KeyFilter, crowded: KeyFilter, window: int):
        self.repeated, self.crowded, self.window = repeated, crowded, window
        self.seen: dict[int, tuple | None] = {}

    def pieces(self, text: str | None) -> Iterator[tuple[int, int, int, int, bytes]]:
        """(key, start, stop, content hash, words) of each piece; start and stop count words.

        Under a crowded key every suffix is a piece of its own, its key comes from the whole
        window, and no words are needed.
        """
        from xxhash import xxh64_intdigest

        own = word_hashes(text)
        first, end, keys = suffix_runs(own, self.window)
        chosen = self.repeated.select(keys)
        if not chosen.any():
            return
        crowded = self.crowded.select(keys[chosen])
        short, whole = (own >> np.uint64(32)).astype(">u4").tobytes(), own.tobytes()
        for a, b, key, many in zip(first[chosen].tolist(), end[chosen].tolist(), keys[chosen].tolist(), crowded.tolist()):
            if many:
                for i in range(a, b):
                    content = xxh64_intdigest(whole[8 * i:8 * (i + self.window)])
                    yield content - (1 << 63), i, i + self.window, content, b""
            else:
                stop = b - 1 + self.window
                yield key, a, stop, xxh64_intdigest(whole[8 * a:8 * stop]), short[4 * a:4 * stop]

    def cut(self, doc: int, text: str | None) -> Iterator[tuple]:
        """Rows of PIECE; those with words null are settled passages."""
        for key, start, stop, content, words in self.pieces(text):
            if content in self.seen:
                if earlier := self.seen[content]:
                    yield earlier
                    self.seen[content] = None
                yield doc, doc, start, stop, None
                continue
            if len(self.seen) >= REMEMBERED_PIECES:
                self.seen = {}
            self.seen[content] = (doc, doc, start, stop, None)
            yield key, doc, start, stop, words


def deep_nodes(pieces: list[tuple[int, int, int, bytes]], window: int) -> list[tuple[int, int, int]]:
    """(doc, start, stop) of the repeated passages among the suffixes of one group.

    ``pieces`` are (doc, start, stop, words).  Places count words; neighbouring passages are joined.
    """
    if len(pieces) < 2:
        return []
    if len({words for *_, words in pieces}) == 1:  # copies of one piece: all suffixes meet
        return [piece[:3] for piece in pieces]
    size = 4 * window
    leaves = sorted((words[at:at + size], i, at // 4) for i, (*_, words) in enumerate(pieces)
                    for at in range(0, len(words) - size + 1, 4))
    met: dict[int, list[int]] = {}
    for (prefix, i, at), (following, j, to) in pairwise(leaves):
        if prefix == following:
            met.setdefault(i, []).append(at)
            met.setdefault(j, []).append(to)
    found = []
    for i, places in met.items():
        doc, start, *_ = pieces[i]
        places = np.unique(places)
        breaks = np.flatnonzero(np.diff(places) > 1)
        for first, last in zip(places[np.append(0, breaks + 1)].tolist(), places[np.append(breaks, -1)].tolist()):
            found.append((doc, start + first, start + last + window))
    return found


def repeated_passages(texts: DataFrame, window: int) -> DataFrame:
    """(doc, start, stop) in words of all passages of ``texts`` (doc, text) that a repeat covers.

    Passages may overlap or come more than once.
    """
    shared = texts.sparkSession.sparkContext.broadcast(find_repeated_keys(texts, window))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = PieceCutter(*shared.value, window)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                docs, part = (c.to_pylist() for c in batch.slice(at, 500).columns)
                if rows := [row for doc, text in zip(docs, part) for row in cutter.cut(doc, text)]:
                    yield _batch(rows, PIECE)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, group, found = None, [], []
        for batch in batches:
            for key, doc, start, stop, words in zip(*(c.to_pylist() for c in batch.columns)):
                if words is None:
                    found.append((doc, start, stop))
                    continue
                if key != current:
                    found += deep_nodes(group, window)
                    current, group = key, []
                group.append((doc, start, stop, words))
                if len(found) > 50_000:
                    yield _batch(found, PASSAGE)
                    found = []
        found += deep_nodes(group, window)
        if found:
            yield _batch(found, PASSAGE)

    pieces = texts.select("doc", "text").mapInArrow(cut, "key long, doc long, start int, stop int, words binary")
    return pieces.repartition("key").sortWithinPartitions("key").mapInArrow(grow, "doc long, start int, stop int")


def remove_repeats(docs: DataFrame, window: int) -> DataFrame:
    """Cut every word of ``docs`` (doc_id, text) that lies in a repeated window of ``window`` words.

    A window is repeated if its words also start anywhere else, in the same document or
    another.  All copies go, judged on the input.  Returns doc_id, text (the kept words, joined
    by one blank), n_words and n_removed, for every row.  Words are separated by ASCII white
    space and compared as they are.  Null and empty texts have no words and give an empty text.
    Repeated rows repeat each other.  Other columns are ignored.
    """
    if window < PART:
        raise ValueError(f"a window has {PART} words or more")
    text = F.col("text").cast("string")
    texts = docs.select("doc_id", text.alias("text")).select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("doc"))
    # Equal rows share a doc key and find the same passages, so each passage is kept once.
    covered = (repeated_passages(texts, window).groupBy("doc").agg(F.collect_set(F.struct("start", "stop")).alias("passages"))
               .select("doc", F.col("passages.start").alias("starts"), F.col("passages.stop").alias("stops")))
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.large_string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for doc_id, text, starts, stops in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                    words, n = words_of(text), 0
                    if starts:
                        change = np.bincount(starts, minlength=len(words) + 1) - np.bincount(stops, minlength=len(words) + 1)
                        kept = np.cumsum(change[:-1]) == 0
                        n = len(words) - int(kept.sum())
                    rows.append((doc_id, b" ".join(w for w, k in zip(words, kept) if k) if n else b" ".join(words), len(words), n))
                ids, texts, n_words, n_removed = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.large_binary()).cast(pa.large_string()),
                                                  pa.array(n_words), pa.array(n_removed)], schema=schema)

    return texts.join(covered, "doc", "left").select("doc_id", "text", "starts", "stops").mapInArrow(
        cut, "doc_id long, text string, n_words long, n_removed long")
