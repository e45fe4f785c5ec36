"""Score text quality with a model that is trained on the votes of simple rules.

No labels are needed.  Overlapping rules each vote good, bad or nothing on a document.
Expectation-maximisation over the counts of vote patterns estimates how reliable each rule is,
which gives every pattern a probability of being good.  These probabilities then train a
linear scorer on hashed byte pairs, which also judges what the rules are silent about.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import isnan
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clickflow.llm.common import filter_texts

FEATURES = 2048
#: Documents that the scorer is trained on, at any corpus size.
TRAINING_ROWS = 6000
#: Lowest score of a kept document; clean short texts rarely fall below it.
KEPT_FROM = 0.25
BAD, SILENT, GOOD, NOT_ASKED = 0, 1, 2, 3
#: Signs that one number, address or key adds to a text of any length, and letters of a short one.
ONE_NUMBER, FEW_LETTERS = 40, 20

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_SYMBOL = np.isin(_BYTES, list(b"!#$%&*+/<=>@[]\\^_`{|}~"))
#: Scripts without blanks between words: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u312f\u31f0-\u31ff\u3400-\u4dbf"
                       "\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]+")
#: For each rule: the measure it reads, its limit for a good and for a bad vote.
RULES = {
    "few symbols": ("symbols", 0.03, 0.08),
    "mostly letters": ("other_signs", 0.15, 0.22),
    "few capitals": ("capitals", 0.10, 0.25),
    "no word dominates": ("top_word", 0.12, 0.20),
    "words of usual length": ("odd_length", 0.0, 1.0),
    "words differ": ("sameness", 0.5, 0.8),
    "words do not echo": ("echoes", 0.03, 0.15),
}


def _is_unspaced(text: str, counts: np.ndarray) -> bool:
    """Whether a third of the letters or more, which is half of the content, need no blanks between words."""
    if not counts[0xE0:].any():
        return False
    letters = counts[_UPPER | _LOWER].sum() + counts[0xC0:].sum()
    return 3 * sum(map(len, _UNSPACED.findall(text))) >= letters


def measures(text: str) -> dict[str, float]:
    """Shares between 0 and 1 that the rules compare with their limits; NaN if a rule does not apply.

    The usual length of words says nothing about scripts that put no blanks between them.
    """
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    visible = max(1, counts[~_SPACE].sum())
    in_order = text.split()
    words, n_words = Counter(in_order), max(1, len(in_order))
    length = sum(map(len, in_order)) / n_words
    return {
        "symbols": counts[_SYMBOL].sum() / visible,
        "other_signs": max(0, visible - counts[_UPPER | _LOWER | (_BYTES >= 128)].sum() - ONE_NUMBER) / visible,
        "capitals": counts[_UPPER].sum() / max(FEW_LETTERS, counts[_UPPER | _LOWER].sum()),
        "top_word": max(words.values(), default=0) / n_words if n_words >= 20 else 0.0,
        "odd_length": float("nan") if _is_unspaced(text, counts) else 0.0 if 2.5 <= length <= 15 else 1.0,
        "sameness": max(0.0, 1 - len(words) / min(n_words, 200)) if n_words >= 20 else 0.0,
        "echoes": sum(map(eq, in_order, in_order[1:])) / n_words,
    }


def votes(measured: dict[str, float]) -> str:
    """One digit per rule: 0 bad, 1 no vote, 2 good, 3 if the rule does not apply."""
    return "".join(str(NOT_ASKED if isnan(measured[m]) else GOOD if measured[m] <= good else BAD if measured[m] >= bad else SILENT)
                   for m, good, bad in RULES.values())


def pattern_posteriors(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Probability of a good document for each vote pattern, by expectation-maximisation.

    Each rule has its own chances of voting good, bad or nothing on good and on bad documents.
    A rule that does not apply to a document tells nothing about it.  The start takes a document
    as bad if any rule says so.
    """
    names = sorted(patterns)
    if not names:
        return {}
    weight = np.array([patterns[n] for n in names], float)
    cast = np.array([[int(v) for v in n] for n in names])
    says = np.stack([cast == v for v in (BAD, SILENT, GOOD)], axis=2).astype(float)
    good = np.where((cast == BAD).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        log = []
        for belief in (1 - good, good):
            held = weight * belief
            given = np.einsum("p,prv->rv", held, says)
            chance = (given + 0.1) / (given.sum(axis=1, keepdims=True) + 0.3)
            log.append(np.log((held.sum() + 1) / (weight.sum() + 2)) + np.einsum("prv,rv->p", says, np.log(chance)))
        good = 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))
    return dict(zip(names, good.tolist()))


def features(text: str, measured: dict[str, float]) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs, and one hashed feature per measure's tenth."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint16)
    pairs = (raw[:-1] * np.uint16(157) + raw[1:] * np.uint16(31)) & np.uint16(FEATURES - 1)
    out = np.sqrt(np.bincount(pairs, minlength=FEATURES) / max(1, len(pairs))).astype(np.float32)
    for i, value in enumerate(measured.values()):
        if not isnan(value):
            out[(i * 11 + int(10 * value)) * 37 % FEATURES] += 0.5
    return out


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    posteriors: dict[str, float]

    def score(self, text: str | None) -> float:
        """Probability from 0 to 1 that ``text`` is good; a text without words scores 0."""
        if not text or text.isspace():
            return 0.0
        x = features(text, measures(text))
        return float(1 / (1 + np.exp(-np.clip(x @ self.weights + self.bias, -50, 50))))


def _train(x: np.ndarray, target: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on soft targets by accelerated gradient descent."""
    weights, bias, last = np.zeros(x.shape[1]), 0.0, (np.zeros(x.shape[1]), 0.0)
    for step in range(steps):
        push = step / (step + 3)
        ahead, ahead_bias = weights + push * (weights - last[0]), bias + push * (bias - last[1])
        error = 1 / (1 + np.exp(-np.clip(x @ ahead.astype(np.float32) + ahead_bias, -50, 50))) - target
        last = weights, bias
        weights = ahead - 2.0 * ((error.astype(np.float32) @ x) / len(x) + 1e-5 * ahead)
        bias = ahead_bias - 2.0 * error.mean()
    return weights, bias


def draw_rows(texts: DataFrame, share: float) -> DataFrame:
    """About ``share`` of the rows (text), each drawn on its own, with its lot from 0 to ``share``."""
    return texts.withColumn("lot", F.rand(7)).where(F.col("lot") <= share)


def learn_quality(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn rule reliabilities from all of ``docs`` (text) and the scorer from a bounded sample.

    Vote patterns are counted over the whole corpus; there are at most 4 to the power of the
    number of rules.  The scorer is fitted in one task on at most ``training_rows`` documents
    drawn row by row, so that copies of a text enter in proportion.  Null and blank texts are left out of both.  An empty corpus gives a model
    that rates every text at one half.
    """
    text = F.col("text").cast("string")
    usable = docs.select(text.alias("text")).where(text.rlike(r"\S"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter(votes(measures(t.as_py())) for t in batch.column(0))
            yield pa.RecordBatch.from_pydict({"votes": list(seen), "n": list(seen.values())},
                                             pa.schema([("votes", pa.string()), ("n", pa.int64())]))

    counted = usable.mapInArrow(vote, "votes string, n long").groupBy("votes").agg(F.sum("n").alias("n")).collect()
    patterns = {r.votes: r.n for r in counted}
    posteriors = pattern_posteriors(patterns)
    if not patterns:
        return QualityModel(np.zeros(FEATURES), 0.0, {})
    share = min(1.0, 1.2 * training_rows / sum(patterns.values()))
    drawn = draw_rows(usable, share)

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, lot in zip(*(c.to_pylist() for c in batch.columns)):
                measured = measures(text)
                rows.append((features(text, measured).tobytes(), posteriors[votes(measured)], lot))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["x", "good", "lot"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        xs, targets = [], []
        for batch in batches:
            xs += [np.frombuffer(x, np.float32) for x in batch.column(0).to_pylist()]
            targets += batch.column(1).to_pylist()
        if xs:
            weights, bias = _train(np.stack(xs), np.array(targets))
            yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()], "bias": [float(bias)]})

    fitted = (drawn.mapInArrow(prepare, "x binary, good double, lot double").orderBy("lot").limit(training_rows).coalesce(1)
              .mapInArrow(fit, "weights binary, bias double").first())
    if fitted is None:
        return QualityModel(np.zeros(FEATURES), 0.0, posteriors)
    return QualityModel(np.frombuffer(fitted.weights), fitted.bias, posteriors)


def score_quality(docs: DataFrame, model: QualityModel, least: float = KEPT_FROM) -> DataFrame:
    """(doc_id, score, keep) of every row of ``docs``; keep is whether the score is ``least`` or more.

    The whole text counts.  A null, empty or blank text scores 0.  Repeated rows stay repeated;
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(t.as_py()) for t in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double")
    return scored.withColumn("keep", F.col("score") >= least)


def keep_good(docs: DataFrame, model: QualityModel, least: float = KEPT_FROM) -> DataFrame:
    """The rows of ``docs`` that the model scores ``least`` or more, with all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return filter_texts(docs, lambda: lambda text: shared.value.score(text) >= least)
