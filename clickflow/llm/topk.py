"""Exact nearest neighbours by inner product, one term at a time.

A vector is a set of weighted terms (its components).  Candidates are dealt into blocks; each
block keeps a posting list per term.  A block of queries walks the terms, adding the query
weight times the postings' weights into a dense array of scores, and keeps its best k.  The
blocks' best rows are then merged per query.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

#: Rows of a block; together they bound a task's memory at any table size.
CANDIDATE_BLOCK, QUERY_BLOCK, SCORED_TOGETHER = 8192, 4096, 32
_LEAST = np.iinfo(np.int64).min


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows whose vector is present and has only finite components."""
    vector = F.col(vector_col).cast("array<double>")
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return df.select(F.col(id_col).alias("id"), vector.alias("vector")).where(vector.isNotNull() & ~broken)


def _weights(vectors: pd.Series, scale: float, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = np.floor(scale * np.asarray(v, np.float64))
    return out


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores; of equal ones, the first."""
    if len(scores) <= k:
        return np.flatnonzero(scores > _LEAST)
    bar = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > bar)
    if bar == _LEAST:
        return above
    return np.concatenate([above, np.flatnonzero(scores == bar)[:k - len(above)]])


def score_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int, scale: float) -> pd.DataFrame:
    """The k best candidates of one block for each query of another."""
    candidates = candidates.sort_values("id", kind="stable")
    ids, asked = candidates["id"].to_numpy(), queries[["id", "vector_hash"]].to_numpy()
    width = max((len(v) for side in (queries, candidates) for v in side["vector"]), default=0)
    matrix = _weights(candidates["vector"], scale, width)
    postings = [(np.flatnonzero(column), column[column != 0]) for column in matrix.T]
    found = []
    for at in range(0, len(queries), SCORED_TOGETHER):
        wanted = _weights(queries["vector"].iloc[at:at + SCORED_TOGETHER], scale, width)
        scores = np.zeros((len(wanted), len(ids)), np.int64)
        for term, (where, weights) in enumerate(postings):
            rows = np.flatnonzero(wanted[:, term])
            if len(where) == len(ids) and len(rows) == len(wanted):
                scores += wanted[:, term, None] * weights
            elif len(where) and len(rows):
                scores[np.ix_(rows, where)] += wanted[rows, term, None] * weights
        for (query_id, vector_hash), row in zip(asked[at:at + SCORED_TOGETHER], scores):
            row[ids == query_id] = _LEAST
            best = _best(row, k)
            found.append(pd.DataFrame({"query_id": query_id, "vector_hash": vector_hash, "vec_id": ids[best], "score": row[best]}))
    return pd.concat(found, ignore_index=True)


def top_k(candidates: DataFrame, queries: DataFrame, k: int, scale: float,
          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query row.

    Components x weigh ``floor(scale * x)``, so scores are exact integers.  Returns query_id,
    rank (from 1), vec_id and score; equal scores go to the smaller vec_id.  A candidate with
    the query's own id is no candidate.  A repeated query row is answered once; different
    vectors under one query id are answered each, with ranks of their own.  A repeated
    candidate row can be found once for each time it is there.  Rows with a null id take no
    part on either side, and neither do vectors that are null or hold a null or non-finite
    component.  Missing trailing components count as 0; other columns are ignored.  With fewer
    than ``k`` candidates a query gets all of them.

    Every query meets every candidate, in a grid of blocks of fixed size: a task holds one
    block of each side, at any table size and however frequent one vector is.
    """
    candidates = usable_vectors(candidates, id_col, vector_col).where("id IS NOT NULL")
    queries = (usable_vectors(queries, id_col, vector_col).where("id IS NOT NULL").distinct()
               .withColumn("vector_hash", F.xxhash64("vector")))
    columns = max(1, math.ceil(candidates.count() / CANDIDATE_BLOCK))
    rows = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    dealt = lambda key, n: F.pmod(key, F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("query_block", dealt(F.xxhash64("id", "vector"), rows)).withColumn("block", every(columns))
    # Rows are dealt by their place, so that one repeated row fills no block.
    right = candidates.withColumn("block", dealt(F.monotonically_increasing_id(), columns)).withColumn("query_block", every(rows))

    def compare(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return pd.DataFrame({"query_id": [], "vector_hash": [], "vec_id": [], "score": []}, dtype="int64")
        return score_block(q, c, k, scale)

    cell = ["query_block", "block"]
    scored = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(
        compare, "query_id long, vector_hash long, vec_id long, score long")
    best_first = Window.partitionBy("query_id", "vector_hash").orderBy(F.desc("score"), "vec_id")
    return (scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
