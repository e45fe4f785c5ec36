"""Ranked lexical search with blocked posting lists.

A document is a vector of term impacts, and its score for a query is the sum of the impacts of
the query's terms.  Documents are searched in shards.  Within a shard, each term's posting list
is cut into blocks of similar documents, and a block stores the greatest impact that any of its
documents has for each term.  The sum of these over a query's terms bounds the score of every
document in the block, so a block is skipped only if that bound is below the query's k-th best
score so far: the result is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window, functions as F

from clickflow.llm.common import keep_table

#: Terms of the queries that are searched together in one scan; one longer query is not split.
TERMS_TOGETHER = 6000
#: Impacts (documents times terms) in a shard; bounds a task's memory.
SHARD_CELLS = 8_000_000
#: Most documents in a block of a posting list, and groups of similar documents in a shard.
BLOCK_DOCUMENTS, SIMILAR_GROUPS = 32, 64

#: Letters and digits, A-Z in lower case, and every byte of other characters; the rest separates terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def split_terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return (text or b"").translate(_TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``documents`` documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Shard:
    """The impacts of some documents, with a blocked posting list for each term."""

    def __init__(self, impacts: np.ndarray):
        self.impacts = impacts
        self.lists = {}
        # Summaries are kept in 16 bits, rounded up, so their sums still bound the scores.
        self.shift = max(0, int(impacts.max()).bit_length() - 15)
        self.bounds = (-(-impacts >> self.shift)).astype(np.uint16)
        self.greatest = self.bounds.max(axis=0).astype(np.int64) << self.shift
        # Each document joins the most similar of some evenly spread ones.
        directions = self.bounds.astype(np.float32)
        directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1)
        leaders = directions[::max(1, len(impacts) // SIMILAR_GROUPS)]
        self.by_group = np.argsort((directions @ leaders.T).argmax(axis=1), kind="stable")

    def posting_list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with ``term``, similar ones together, and the summary of each block of them."""
        if term not in self.lists:
            held = self.by_group[self.bounds[self.by_group, term] > 0]
            whole = len(held) // BLOCK_DOCUMENTS * BLOCK_DOCUMENTS
            summaries = self.bounds[held[:whole]].reshape(-1, BLOCK_DOCUMENTS, self.bounds.shape[1]).max(axis=1)
            if whole < len(held):
                summaries = np.vstack((summaries, self.bounds[held[whole:]].max(axis=0)))
            self.lists[term] = held, summaries
        return self.lists[term]

    def search(self, terms: np.ndarray, bar: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``k`` best, with their scores.

        All documents scoring above 0 and at least ``bar`` are among them, unless ``k`` others
        score higher.
        """
        terms = terms[np.argsort(-self.greatest[terms], kind="stable")]
        # What the terms from here on can add up to.
        rest = np.cumsum(self.greatest[terms][::-1])[::-1]
        seen = np.zeros(len(self.impacts), bool)
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for term, most in zip(terms, rest):
            if most < bar or most == 0:
                break
            held, summaries = self.posting_list(int(term))
            near = summaries[:, terms].sum(axis=1, dtype=np.int64) << self.shift >= bar
            fresh = held[np.repeat(near, BLOCK_DOCUMENTS)[:len(held)] & ~seen[held]]
            seen[fresh] = True
            new = self.impacts[np.ix_(fresh, terms)].sum(axis=1)
            good = new >= max(bar, 1)
            found, scores = np.concatenate((found, fresh[good])), np.concatenate((scores, new[good]))
            if len(scores) >= k:
                bar = max(bar, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
        return found, scores


def _query_blocks(queries: DataFrame, id_col: str) -> Iterator[list[tuple[int | None, set[bytes]]]]:
    """Queries with their terms, in lists of bounded size; rows with equal ids form one query."""
    block, terms = [], set()
    rows = queries.select(F.col(id_col).cast("long").alias("id"), F.col("text").cast("binary")).orderBy("id")
    for row in rows.toLocalIterator():
        own = set(split_terms(row.text))
        if block and block[-1][0] == row.id:
            block[-1][1].update(own)
        else:
            if block and len(terms | own) > TERMS_TOGETHER:
                yield block
                block, terms = [], set()
            block.append((row.id, own))
        terms |= own
    if terms:
        yield block


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id and length in terms of every document, and how often it holds each numbered term."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)
    schema = pa.schema([("doc_id", pa.int64()), ("length", pa.int64()),
                        ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for doc_id, text in zip(*(c.to_pylist() for c in part.columns)):
                    words = split_terms(text)
                    held = Counter(filter(known.__contains__, words))
                    rows.append((doc_id, len(words), [known[t] for t in held], list(held.values())))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(
        count, "doc_id long, length long, terms array<int>, counts array<int>")


def _search_block(docs: DataFrame, queries: list[tuple[int | None, set[bytes]]], k: int) -> DataFrame:
    """For each query and task, the best ``k`` of the documents that the task reads."""
    spark = docs.sparkSession
    numbers = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in queries))))}
    counted = keep_table(spark, count_terms(docs, numbers), "term-counts")
    size: Row = counted.where("length > 0").agg(F.count("*").alias("documents"), F.sum("length").alias("terms")).first()
    weights = np.full(len(numbers), term_weight(size.documents, 0), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[row.term] = term_weight(size.documents, row["count"])
    wanted = [(query, np.array(sorted(numbers[t] for t in terms))) for query, terms in queries if terms]
    shared = spark.sparkContext.broadcast((weights, wanted, size.documents, size.terms))
    shard_rows = max(1, SHARD_CELLS // len(numbers))

    def impacts(part: pa.Table) -> np.ndarray:
        weights, _, documents, total = shared.value
        lengths = part["length"].to_numpy()
        damping = 20 * (100 - 50 + 50 * lengths * documents // total)
        held, counts = (part[c].combine_chunks() for c in ("terms", "counts"))
        rows = np.repeat(np.arange(len(part)), held.value_lengths().to_numpy())
        terms, counts = held.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        out = np.zeros((len(part), len(weights)), np.int64)
        out[rows, terms] = weights[terms] * (1_000_000_000 * counts // (1000 * counts + damping[rows]))
        return out

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value[1]
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            for at in range(0, batch.num_rows, shard_rows):
                part = pa.Table.from_batches([batch.slice(at, shard_rows)])
                ids, shard = part["doc_id"].to_numpy(), Shard(impacts(part))
                for i, (_, terms) in enumerate(queries):
                    old_ids, old_scores = best[i]
                    found, scores = shard.search(terms, int(old_scores[-1]) if len(old_scores) == k else 0, k)
                    all_ids, scores = np.concatenate((old_ids, ids[found])), np.concatenate((old_scores, scores))
                    order = np.lexsort((all_ids, -scores))[:k]
                    best[i] = all_ids[order], scores[order]
        for (query, _), (ids, scores) in zip(queries, best):
            yield pa.RecordBatch.from_arrays([pa.array([query] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)],
                                             ["item_id", "doc_id", "score"])

    return counted.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(search, "item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, k: int, id_col: str = "item_id") -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each query (``id_col``, text), by their common terms.

    Terms are runs of ASCII letters and digits and of all other non-ASCII characters; only A-Z
    is put into lower case.  Rare terms weigh more, repeats add less and less, and long
    documents need more of them.  Returns item_id, rank (from 1), doc_id and score, without
    documents that score 0; equal scores go to the smaller doc_id.

    A document without terms (null or empty text) counts nowhere.  Repeated documents count
    and rank each; those without a doc_id count, but aren't returned.  Query rows with the same
    id form one query; a query without terms returns nothing.  Other columns are ignored.

    Every ``TERMS_TOGETHER`` terms of the queries take one scan.  A task holds one shard and
    the best ``k`` documents of each query; only the latter are shuffled.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in _query_blocks(queries, id_col):
        found = found.union(_search_block(docs, block, k))
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
