"""Identify the language of a text from the character trigrams that each language uses.

Each slot of a Bloom filter holds one bit per language instead of a single bit.  The slots of
a trigram, combined by AND, give every language containing it in one look-up; every 64
languages have a filter of their own.  A text's hits
are counted per language, and the hits that the filter's fill would give by chance are taken
off before the languages are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

UNKNOWN = "und"
_PLANE = 0x10000
_CHARS = [chr(i) if not 0xD800 <= i < 0xE000 else " " for i in range(_PLANE)]
_LETTER = np.array([c.isalpha() for c in _CHARS])
#: Lower-case code of each letter, a blank for anything else.
_FOLDED = np.array([ord(c.lower()[0]) if c.isalpha() else 32 for c in _CHARS], np.int64)
_HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Trigram codes around each letter of ``text`` and the positions of those letters.

    A code packs three code points, so different trigrams never share one.  Case is ignored
    and anything but a letter counts as a blank.
    """
    raw = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    if raw.max() < _PLANE:
        folded, letter = _FOLDED[raw], _LETTER[raw[1:-1]]
    else:
        beyond, low = raw >= _PLANE, np.minimum(raw, _PLANE - 1)
        beyond_letter = beyond & np.isin(raw, [c for c in np.unique(raw[beyond]) if chr(c).isalpha()])
        folded = np.where(beyond, np.where(beyond_letter, raw, 32), _FOLDED[low])
        letter = np.where(beyond, beyond_letter, _LETTER[low])[1:-1]
    at = np.flatnonzero(letter)
    return (folded[at] << 42) | (folded[at + 1] << 21) | folded[at + 2], at


@dataclass
class LanguageFilter:
    """Bloom filters with one bit per language in each slot, for up to 64 languages each."""

    languages: list[str]
    filters: list[np.ndarray]
    false_rates: np.ndarray

    @staticmethod
    def positions(codes: np.ndarray, size: int) -> list[np.ndarray]:
        shift = np.uint64(64 - size.bit_length() + 1)
        codes = codes.astype(np.uint64)
        codes = codes ^ (codes >> np.uint64(31))
        return [(codes * np.uint64(h)) >> shift for h in _HASHES]

    @classmethod
    def build(cls, languages: list[str], grams: dict[str, np.ndarray]) -> "LanguageFilter":
        """``grams``: trigram codes by language.  Slots number 16 or more per trigram."""
        largest = max((len(g) for g in grams.values()), default=0)
        size = 1 << max(10, (16 * largest).bit_length())
        kinds = (np.uint8, np.uint16, np.uint32, np.uint64)
        filters, filled = [], []
        for at in range(0, len(languages), 64):
            part = languages[at:at + 64]
            slots = np.zeros(size, next(k for k in kinds if np.iinfo(k).bits >= len(part)))
            for bit, language in enumerate(part):
                for where in cls.positions(grams.get(language, np.array([], np.int64)), size):
                    slots[where] |= slots.dtype.type(1 << bit)
            filters.append(slots)
            filled += [np.mean(slots >> slots.dtype.type(b) & slots.dtype.type(1)) for b in range(len(part))]
        return cls(languages, filters, np.array(filled) ** len(_HASHES))

    def hits(self, codes: np.ndarray) -> np.ndarray:
        """How many of ``codes`` each language contains."""
        first, *others = self.positions(codes, len(self.filters[0]))
        counts = []
        for at, slots in enumerate(self.filters):
            masks = slots[first]
            for where in others:
                masks = masks & slots[where]
            counts += [np.count_nonzero(masks & masks.dtype.type(1 << b)) for b in range(len(self.languages[64 * at:64 * (at + 1)]))]
        return np.array(counts, float)

    def identify(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and the share of the text's trigrams that it explains."""
        codes = trigrams(text or "")[0]
        if not len(codes) or not self.languages:
            return UNKNOWN, 0.0
        real = (self.hits(codes) - len(codes) * self.false_rates) / np.maximum(1 - self.false_rates, 1e-9)
        best = int(np.argmax(real))
        return self.languages[best], float(np.clip(real[best] / len(codes), 0, 1))


def count_trigrams(docs: DataFrame) -> DataFrame:
    """(lang, gram, n): how often each trigram occurs in the texts of each language."""
    schema = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                by_lang: dict[str, list[np.ndarray]] = {}
                part = batch.slice(at, 1000)
                for text, lang in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    by_lang.setdefault(lang, []).append(trigrams(text)[0])
                for lang, codes in by_lang.items():
                    found = pc.value_counts(pa.array(np.concatenate(codes)))
                    grams, n = found.field("values"), found.field("counts")
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), grams, n],
                                                     schema=schema)

    usable = docs.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
    return usable.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn_filter(docs: DataFrame, least_share: float = 2e-5, least_lead: float = 0.2) -> LanguageFilter:
    """Learn the trigrams of each language from all of ``docs`` (text, lang).

    A language contains a trigram if it makes up at least ``least_share`` of the language's
    trigrams, and at least ``least_lead`` of the share in the language that uses it most; this
    keeps out what quotations of another language bring in.  So at most 1 / ``least_share``
    trigrams per language reach the Spark driver, whatever the corpus size.  Rows without text
    or language are ignored.
    """
    counts = count_trigrams(docs)
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = (counts.join(F.broadcast(totals.where(F.col("total") > 0)), "lang")
              .withColumn("share", F.col("n") / F.col("total")).where(F.col("share") >= least_share)
              .select("lang", "gram", "share").toPandas())
    top = shares.groupby("gram")["share"].transform("max")
    kept = shares[shares["share"] >= least_lead * top]
    grams = {lang: part["gram"].to_numpy(np.int64) for lang, part in kept.groupby("lang")}
    return LanguageFilter.build(sorted(grams), grams)


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add lang_pred and score (0 to 1) to the doc_id of every row of ``docs``.

    Only ``text`` is looked at, as a whole.  A text that is null or has no letter gets the
    language ``und`` and score 0; equally likely languages resolve to the first by name.
    Repeated rows stay repeated; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.identify(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        identify, "doc_id long, lang_pred string, score double")


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, chosen by a checksum of their id, for measuring accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
