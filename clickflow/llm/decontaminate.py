"""Find benchmark passages inside documents, also when they were edited a little.

By the q-gram lemma, a copy of an n-character passage with at most e edits shares at least
n - q + 1 - q * e of its q-grams with the passage, and all of them lie on diagonals (position
in the document less position in the passage) that differ by at most e.  Shared q-grams are
counted in overlapping bands of diagonals.  Only bands that reach the bound are aligned, within
the band, to get the true number of edits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clickflow.llm.common import filter_texts

Q = 10
#: Characters of passages that are searched for in one pass; more take further passes.
PASSAGE_BLOCK = 2_000_000
#: Longest pattern whose endless repetition is cut short.
LONGEST_PATTERN = 8
#: Pairs of equal grams that are counted together; bounds memory for texts that repeat one pattern.
PAIRS_TOGETHER = 2_000_000
#: Shorter passages, such as "What is it?", are found in texts that have nothing to do with them.
LEAST_CHARS = 32
_PAD = 0


def normalised(text: str) -> np.ndarray:
    """Code points without case, with every white space or control character as a blank."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    codes = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes < 33, np.uint32(32), codes)


def telling_places(codes: np.ndarray) -> np.ndarray:
    """Places of the characters to compare: one blank of each run, and only the start of long patterns.

    A pattern of up to ``LONGEST_PATTERN`` characters that goes on and on, such as a ruler of
    dashes, is cut by whole repetitions.  So neither indents nor the length of rulers make a
    difference, and a text of nothing else has few grams.
    """
    places = np.arange(len(codes))
    blank = codes == 32
    doubled = blank[1:] & blank[:-1]
    if doubled.any():
        places = places[np.concatenate(([True], ~doubled))]
    for period in range(1, LONGEST_PATTERN + 1):
        now = codes[places]
        least = Q - 2 if period == 1 else 2 * Q
        breaks = np.concatenate(([period - 1], np.flatnonzero(now[period:] != now[:-period]) + period, [len(now)]))
        long = np.flatnonzero(np.diff(breaks) > least + period)
        if len(long):
            keep = np.ones(len(now), bool)
            for start, stop in zip((breaks[long] + 1 + least).tolist(), breaks[long + 1].tolist()):
                keep[start:start + (stop - start) // period * period] = False
            places = places[keep]
    return places


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the ten characters from each position on."""
    if len(codes) < Q:
        return np.zeros(0, np.uint32)
    two = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    four = two[:-2] * np.uint32(0x85EBCA77) + two[2:]
    eight = four[:-4] * np.uint32(0xC2B2AE3D) + four[4:]
    return (eight[:-2] * np.uint32(0x27D4EB2F) + two[8:]) * np.uint32(0x165667B1)


def align(passage: np.ndarray, text: np.ndarray, first: int, last: int) -> tuple[int, int, int]:
    """Fewest edits that turn ``passage`` into a part of ``text``, on diagonals first to last.

    Returns (edits, start, stop) of that part.
    """
    width = last - first + 1
    offsets = np.arange(width)
    padded = np.full(len(passage) + width, _PAD, np.uint32)
    low, high = max(0, first), min(len(text), first + len(padded))
    if high > low:
        padded[low - first:high - first] = text[low:high]
    big = len(passage) + width
    # Cost and start travel together: cost in the high digits, start offset in the low ones.
    unit = np.int64(width + 1)
    row = offsets.astype(np.int64)
    for j, char in enumerate(passage):
        best = row + unit * (padded[j:j + width] != char)
        best[:-1] = np.minimum(best[:-1], row[1:] + unit)
        row = np.minimum.accumulate(best - unit * offsets) + unit * offsets
    end = int(np.argmin(row // unit))
    edits, start = divmod(int(row[end]), int(unit))
    return min(edits, big), max(0, first + start), min(len(text), first + end + len(passage))


@dataclass
class PassageIndex:
    """The q-grams of a bounded set of passages, with their places."""

    ids: list[int]
    passages: list[np.ndarray]
    budgets: np.ndarray
    needed: np.ndarray
    flags: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    reach: int
    span: int
    dense: int

    @classmethod
    def build(cls, items: list[tuple[int, str]], edit_share: float, least_chars: int = Q) -> "PassageIndex":
        items = [(i, codes[telling_places(codes)]) for i, codes in ((i, normalised(t.strip())) for i, t in items)]
        items = [(i, codes) for i, codes in items if len(codes) >= max(Q, least_chars)]
        length = np.array([len(c) for _, c in items], np.int64)
        budgets = np.minimum((edit_share * length).astype(np.int64), (length - Q) // Q)
        hashes = [gram_hashes(c) for _, c in items]
        every = np.concatenate([*hashes, np.zeros(0, np.uint32)])
        owner = np.repeat(np.arange(len(items)), [len(h) for h in hashes])
        place = np.concatenate([*(np.arange(len(h)) for h in hashes), np.zeros(0, np.int64)]).astype(np.int64)
        order = np.argsort(every, kind="stable")
        grams, first = np.unique(every[order], return_index=True)
        flags = np.zeros(1 << 22, bool)
        flags[grams >> np.uint32(10)] = True
        needed = length - Q + 1 - Q * budgets
        # Cut a copy into stretches as long as the shortest copy: one of them has its share of
        # the grams, so a text without any stretch as dense as that holds no copy.
        copy = length + budgets
        span = int(copy.min(initial=1 << 40))
        dense = int((-(-needed // -(-copy // span))).min(initial=1 << 40))
        return cls([i for i, _ in items], [c for _, c in items], budgets, needed, flags, grams,
                   np.append(first, len(every)), owner[order], place[order], int(copy.max(initial=0)), span, dense)

    def near_dense_stretches(self, at: np.ndarray) -> np.ndarray:
        """Which of the sorted places ``at`` lie within a copy's length of a dense stretch."""
        start = np.flatnonzero(at[self.dense - 1:] - at[:len(at) - self.dense + 1] < self.span) if len(at) >= self.dense else at[:0]
        change = np.zeros(len(at) + 1, np.int64)
        np.add.at(change, np.searchsorted(at, at[start] - self.reach), 1)
        np.add.at(change, np.searchsorted(at, at[start] + self.span + self.reach), -1)
        return np.cumsum(change[:-1]) > 0

    def crowded_bands(self, codes: np.ndarray) -> list[int]:
        """Bands of diagonals that share enough q-grams with a passage, in order.

        A band of passage p that starts at the n-th of its steps is p * (steps in the text) + n.
        """
        hashes = gram_hashes(codes)
        at = np.flatnonzero(self.flags[hashes >> np.uint32(10)])
        found = np.searchsorted(self.grams, hashes[at])
        real = self.grams[np.minimum(found, len(self.grams) - 1)] == hashes[at]
        at, found = at[real], found[real]
        near = self.near_dense_stretches(at)
        at, found = at[near], found[near]
        if not len(at):
            return []
        pairs = self.first[found + 1] - self.first[found]
        parts = np.flatnonzero(np.diff(np.cumsum(pairs) // PAIRS_TOGETHER, prepend=-1))
        cells, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for a, b in zip(parts, np.append(parts[1:], len(at))):
            n = pairs[a:b]
            entry = np.repeat(self.first[found[a:b]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            owner, diagonal = self.owner[entry], np.repeat(at[a:b], n) - self.place[entry]
            own = owner * self.steps(codes) + (diagonal + self.reach) // (self.budgets[owner] + 1)
            own, more = np.unique(own, return_counts=True)
            if len(cells):
                own, where = np.unique(np.concatenate((cells, own)), return_inverse=True)
                more = np.bincount(where, np.concatenate((counts, more))).astype(np.int64)
            cells, counts = own, more
        joined = counts.copy()  # a band is a cell and the next one, so that bands overlap by half
        joined[:-1] += np.where(np.diff(cells) == 1, counts[1:], 0)
        return cells[joined >= self.needed[cells // self.steps(codes)]].tolist()

    def steps(self, codes: np.ndarray) -> int:
        return len(codes) + self.reach + 2

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item id, start, stop, edits) of every passage in ``text`` within its edit budget."""
        if not text or not len(self.grams):
            return []
        codes = normalised(text)
        places = telling_places(codes)
        codes = codes[places]
        found, last = [], None
        for key in self.crowded_bands(codes):
            who, at = divmod(key, self.steps(codes))
            passage, budget = self.passages[who], int(self.budgets[who])
            start = at * (budget + 1) - self.reach
            likely = max(range(max(0, start), max(0, start) + 2 * (budget + 1)),
                         key=lambda d: np.count_nonzero(codes[d:d + len(passage)] == passage[:len(codes) - d]) if d < len(codes) else 0)
            if np.array_equal(codes[likely:likely + len(passage)], passage):
                hit = (self.ids[who], likely, likely + len(passage), 0)
            else:
                edits, a, b = align(passage, codes, start - budget, start + 3 * budget + 1)
                if edits > budget:
                    continue
                hit = (self.ids[who], a, b, edits)
            if last and last[0] == hit[0] and hit[1] < last[2]:  # the same copy, seen in two bands
                if hit[3] < last[3]:
                    found[-1] = last = hit
                continue
            found.append(hit)
            last = hit
        return [(item, int(places[a]), int(places[b - 1]) + 1, edits) for item, a, b, edits in found]


def passage_blocks(benchmark: DataFrame, edit_share: float, least_chars: int) -> Iterator[PassageIndex]:
    """Indexes over all passages of ``benchmark``, each of bounded size."""
    items = (benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
             .where(F.length(F.trim("text")) >= Q).distinct())
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // PASSAGE_BLOCK + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = sorted((-1 if r.item_id is None else r.item_id, r.text) for r in part.toLocalIterator())
        yield PassageIndex.build(rows, edit_share, least_chars)


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.08,
               least_chars: int = LEAST_CHARS) -> DataFrame:
    """Every copy of a ``benchmark`` passage (item_id, text) inside ``docs`` (doc_id, text).

    A passage counts as found if at most ``edit_share`` of its characters were edited, up to the
    largest number that ten-character grams can still prove.  Case and the kind and amount of
    white space do not count, nor does the length of rulers and other endlessly repeated signs.  Returns doc_id, item_id, start, stop (code points) and edits, one row per
    copy.  Null and empty texts contain nothing.  Passages of fewer than ``least_chars``
    characters are not searched for, as other texts hold such short questions too.  A null item_id is given as -1.  Repeated documents are reported each; other columns are
    ignored.  Documents are read where they are scanned, once per block of passages.
    """
    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "item_id", "start", "stop", "edits")])
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = None
    for index in passage_blocks(benchmark, edit_share, least_chars):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(doc_id.as_py(), *hit) for doc_id, text in zip(*batch.columns) for hit in shared.value.find(text.as_py())]
                if hits:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*hits)], schema=schema)

        part = texts.mapInArrow(search, "doc_id long, item_id long, start long, stop long, edits long")
        found = part if found is None else found.unionAll(part)
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.08,
                least_chars: int = LEAST_CHARS) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``benchmark``, with all columns unchanged."""
    for index in passage_blocks(benchmark, edit_share, least_chars):
        shared = docs.sparkSession.sparkContext.broadcast(index)
        docs = filter_texts(docs, lambda shared=shared: lambda text: not shared.value.find(text))
    return docs
