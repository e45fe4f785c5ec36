"""Encode texts into the pieces of a merge-type SentencePiece vocabulary, and decode them again.

A text starts as single characters.  An agenda holds every adjacent pair of symbols that forms
a piece, ordered by the piece's score, then from left to right; the first pair is merged, its
neighbours get new offers, and so on until no pair is left.  Characters between which no piece
can lie are cut apart first, so most agendas are short: equal-length ones are worked off
together as rows of an array, long ones with a heap.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Characters encoded together; bounds a task's memory.
CHARS_TOGETHER = 1_000_000
#: Characters of words that a worker keeps with their ids before it starts anew.
KNOWN_CHARS = 16_000_000
#: Symbols up to which agendas are worked off as array rows.
SHORT_AGENDA = 40
_NONE = np.iinfo(np.int32).max
_WORD = re.compile("▁+[^▁]*|[^▁]+")


def _look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key stands among the sorted ``keys``, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after another."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(shift, lengths) + np.arange(lengths.sum())


class WordNumbers(dict):
    """Numbers words in the order they are first seen, and lists the new ones."""

    def __init__(self):
        self.new, self.chars = [], 0

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        self.chars += len(word)
        return number


class MergeVocabulary:
    """The merge rules of a SentencePiece model with byte fallback.

    A symbol is a piece id or, for a character that is no piece, the number of pieces plus its
    code point.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = lib = SentencePieceProcessor(model_proto=model)
        self.size = lib.get_piece_size()
        special = [lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) for i in range(self.size)]
        pieces = {lib.id_to_piece(i): i for i in range(self.size) if not special[i]}
        self.byte_ids = np.array([lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if not all(lib.is_byte(int(i)) for i in self.byte_ids):
            raise ValueError("the vocabulary has no byte pieces")
        self.of_char = np.arange(0x110000, dtype=np.int32) + self.size
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        order = {score: n for n, score in enumerate(sorted({lib.get_score(i) for i in pieces.values()}, reverse=True))}
        offers, neighbours = {}, set()
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                left, right = (pieces.get(part, self.of_char[ord(part)] if len(part) == 1 else None)
                               for part in (piece[:cut], piece[cut:]))
                neighbours.add(ord(piece[cut - 1]) << 32 | ord(piece[cut]))
                if left is not None and right is not None:
                    offers[int(left) << 32 | int(right)] = (order[lib.get_score(i)], i)
        self.offers = offers
        self.pairs = np.array(sorted(offers) or [-1], np.int64)
        self.ranks, self.merged = np.array([offers.get(k, (_NONE, 0)) for k in self.pairs.tolist()], np.int32).T
        self.neighbours = np.array(sorted(neighbours) or [-1], np.int64)
        self.blank_starts_pieces = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self._forget()

    def _forget(self) -> None:
        """Start with no known words: their numbers, where their ids start, and the ids."""
        self.number, self.starts, self.ids = WordNumbers(), np.zeros(1, np.int64), np.zeros(0, "<u4")

    def _learn(self, words: list[str]) -> None:
        ids, lengths = self.encode_words(words)
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(lengths)))
        self.ids = np.concatenate((self.ids, ids.astype("<u4")))

    def _offers(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair of symbols; the rank of a pair that forms none is the highest."""
        at, found = _look_up(self.pairs, left.astype(np.int64) << 32 | right)
        return np.where(found, self.ranks[at], _NONE), self.merged[at]

    def merge_rows(self, symbols: np.ndarray) -> np.ndarray:
        """Work off one agenda per row; what merging frees at the end of a row becomes -1."""
        result = np.full_like(symbols, -1)
        rows = np.arange(len(symbols))
        ranks, merged = self._offers(symbols[:, :-1], symbols[:, 1:])
        while len(rows):
            width = symbols.shape[1]
            best = ranks.argmin(axis=1) if width > 1 else np.zeros(len(rows), np.int64)
            open_ = ranks[np.arange(len(rows)), best] < _NONE if width > 1 else np.zeros(len(rows), bool)
            result[rows[~open_], :width] = symbols[~open_]
            rows, symbols, ranks, merged, best = (x[open_] for x in (rows, symbols, ranks, merged, best))
            here, before = np.arange(len(rows)), np.arange(width - 1) <= best[:, None]
            piece = merged[here, best]
            symbols = np.where(before, symbols[:, :-1], symbols[:, 1:])
            symbols[here, best] = piece
            before = before[:, :-1]
            ranks, merged = (np.where(before, x[:, :-1], x[:, 1:]) for x in (ranks, merged))
            for at in (best - 1, best):
                r = np.flatnonzero((at >= 0) & (at < width - 2))
                c = at[r]
                ranks[r, c], merged[r, c] = self._offers(symbols[r, c], symbols[r, c + 1])
        return result

    def merge_long(self, symbols: list[int]) -> list[int]:
        """Work off the agenda of one long run of symbols."""
        n, offers = len(symbols), self.offers
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < n and (found := offers.get(symbols[left] << 32 | symbols[right])):
                heapq.heappush(agenda, (found[0], left, right, symbols[left], symbols[right], found[1]))

        for i in range(n - 1):
            offer(i, i + 1)
        while agenda:
            _, left, right, first, second, piece = heapq.heappop(agenda)
            if symbols[left] != first or symbols[right] != second or after[left] != right:
                continue  # one of the two was merged meanwhile
            symbols[left], symbols[right] = piece, -1
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [s for s in symbols if s >= 0]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after another, and how many each word has."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        cut = np.ones(len(codes), bool)
        cut[1:] = ~_look_up(self.neighbours, codes[:-1] << 32 | codes[1:])[1]
        cut[starts] = True
        symbols = self.of_char[codes]
        runs = np.flatnonzero(cut)
        run_lengths = np.diff(runs, append=len(codes))
        for n in np.unique(run_lengths[run_lengths > 1]):
            these = runs[run_lengths == n]
            if n <= SHORT_AGENDA:
                places = these[:, None] + np.arange(n)
                symbols[places] = self.merge_rows(symbols[places])
                continue
            for at in these:
                done = self.merge_long(symbols[at:at + n].tolist())
                symbols[at:at + n] = -1
                symbols[at:at + len(done)] = done
        # A character that is no piece becomes its UTF-8 bytes.
        unknown = np.flatnonzero(symbols >= self.size)
        counts = (symbols >= 0).astype(np.int64)
        as_bytes = [chr(c).encode() for c in (symbols[unknown] - self.size).tolist()]
        counts[unknown] = [len(b) for b in as_bytes]
        ids = np.repeat(symbols, counts)
        first = np.cumsum(counts) - counts
        ids[_ranges(first[unknown], counts[unknown])] = self.byte_ids[np.frombuffer(b"".join(as_bytes), np.uint8)]
        return ids, np.add.reduceat(counts, starts)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text between the begin and end ids, as unsigned 32-bit integers."""
        plain = self.library.normalize(texts)
        split = _WORD.findall if self.blank_starts_pieces else lambda text: [text] if text else []
        words, counts = [], []
        for text in plain:
            found = split(text)
            words += found
            counts.append(len(found))
        which = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        if self.number.new:
            self._learn(self.number.new)
            self.number.new = []
        lengths = self.starts[which + 1] - self.starts[which]
        every = self.ids[_ranges(self.starts[which], lengths)]
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.cumsum([0] + counts)]
        if self.number.chars > KNOWN_CHARS:
            self._forget()
        begin, end = (np.array([i], "<u4") for i in (self.library.bos_id(), self.library.eos_id()))
        return [np.concatenate((begin, every[a:b], end)) for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def worker_vocabulary(model: bytes) -> MergeVocabulary:
    """One vocabulary for all tasks that a Python worker runs."""
    return MergeVocabulary(model)


def _bounded(batch: pa.RecordBatch, most: int) -> Iterator[list[tuple]]:
    """The rows of ``batch`` in lists of up to ``most`` characters, or one longer text."""
    rows, size = [], 0
    for i in range(batch.num_rows):
        row = tuple(column[i].as_py() for column in batch.columns)
        if rows and size + len(row[1] or "") > most:
            yield rows
            rows, size = [], 0
        rows.append(row)
        size += len(row[1] or "")
    if rows:
        yield rows


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """Token ids of every whole text of ``docs`` (doc_id, text), and the text they decode to.

    ``model`` is the content of a SentencePiece model file of the merge type with byte
    fallback.  Returns doc_id, ids (little-endian unsigned 32-bit, with begin and end ids),
    decoded and agrees.  Each Arrow batch is encoded by the sentencepiece library as well:
    agrees tells whether both found the same ids.  Where they did not, ids and decoded are the
    library's.

    A null text is encoded like an empty one, which has only the begin and end ids.  Repeated
    rows give repeated results, other columns are ignored.  The work is one pass over the scan
    without a shuffle; a task holds about a million characters at a time, or one longer text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string()), ("agrees", pa.bool_())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = worker_vocabulary(shared.value)
        library = vocabulary.library
        for batch in batches:
            for rows in _bounded(batch, CHARS_TOGETHER):
                texts = [text or "" for _, text in rows]
                found = [x.tobytes() for x in vocabulary.encode(texts)]
                lists = library.encode(texts, add_bos=True, add_eos=True, num_threads=1)
                expected = [np.fromiter(x, "<u4", len(x)).tobytes() for x in lists]
                yield pa.RecordBatch.from_arrays([
                    pa.array([doc_id for doc_id, _ in rows], pa.int64()),
                    pa.array([a if a == b else b for a, b in zip(found, expected)], pa.binary()),
                    pa.array(library.decode(lists, num_threads=1), pa.string()),
                    pa.array([a == b for a, b in zip(found, expected)], pa.bool_())], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids binary, decoded string, agrees boolean")
