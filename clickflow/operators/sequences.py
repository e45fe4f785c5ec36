"""The page sequences that many sessions have in common.

Longer sequences are only looked for where all their parts are common.  Whether a session
contains a sequence of up to four pages follows from four facts about it: where each page
comes first and last, where each page comes next after another's first visit, and where it came
before another's last visit.  Only the visits at these places matter, so a session of any
length shrinks to at most a few thousand visits before it is looked at as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from clickflow.session import new_work_folder

LONGEST = 4
HOUR = 13  # length of the 'yyyy-MM-dd HH' prefix of action_time
_NEVER = np.iinfo(np.int64).max


class Landmarks:
    """Where the pages 0 to ``n_pages`` - 1 stand in one session."""

    def __init__(self, visits: np.ndarray, n_pages: int):
        self.first, self.last = np.full(n_pages, _NEVER), np.full(n_pages, -1)
        self.next = np.full((n_pages, n_pages), _NEVER)  # [a, b]: the first b after the first a
        self.before = np.full((n_pages, n_pages), -1)  # [a, b]: the last a before the last b
        places = np.arange(len(visits))
        # Where a page is written more than once, the value written last stays.
        self.last[visits] = places
        self.first[visits[::-1]] = places[::-1]
        pages = np.flatnonzero(self.last >= 0)
        page, back = np.nonzero(places[::-1] > self.first[pages, None])
        at = len(visits) - 1 - back
        self.next[pages[page], visits[at]] = at
        page, at = np.nonzero(places < self.last[pages, None])
        self.before[visits[at], pages[page]] = at


class Candidates:
    """Sequences of one length from two to four, in order, that sessions are searched for."""

    def __init__(self, sequences: np.ndarray):
        self.sequences = sequences
        heads, self.starts, self.counts = np.unique(sequences[:, :2], axis=0, return_index=True, return_counts=True)
        self.heads = tuple(heads.T)

    def contained_in(self, session: Landmarks) -> np.ndarray:
        """Numbers of the sequences that the session contains; only those whose first two pages fit are tried."""
        reached = session.next[self.heads]
        fits = np.flatnonzero(reached < _NEVER)
        counts = self.counts[fits]
        numbers = np.repeat(self.starts[fits] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        rest = self.sequences[numbers, 2:].T
        if len(rest) == 0:
            return numbers
        left_by = session.last[rest[0]] if len(rest) == 1 else session.before[rest[0], rest[1]]
        return numbers[np.repeat(reached[fits], counts) < left_by]


@F.pandas_udf(ArrayType(LongType()))
def telling_visits(sessions: pd.Series) -> pd.Series:
    """Each list of pages without the visits that no sequence of up to four pages needs."""
    def shorten(pages: np.ndarray) -> np.ndarray:
        known, visits = np.unique(pages, return_inverse=True)
        if len(pages) < 4 * len(known):
            return pages
        marks = Landmarks(visits, len(known))
        places = np.concatenate([x.ravel() for x in (marks.first, marks.last, marks.next, marks.before)])
        return pages[np.unique(places[(places >= 0) & (places < _NEVER)])]

    return sessions.map(shorten)


def session_visits(actions: DataFrame) -> DataFrame:
    """One row per session with its telling pages in order of time, then page.

    Sessions are shortened hour by hour before they are put together, so no task holds all
    visits of a session with a large share of the log.
    """
    # More equal visits in a row than a sequence has places make no difference.
    visit = F.struct("action_time", "page_id", F.least("count", F.lit(LONGEST)).cast("int").alias("n"))
    in_order = F.flatten(F.transform(F.sort_array(F.collect_list(visit)), lambda v: F.array_repeat(v["page_id"], v["n"])))
    hours = (actions.groupBy("session_id", "action_time", "page_id").count()
             .groupBy("session_id", F.substring("action_time", 1, HOUR).alias("hour"))
             .agg(in_order.alias("pages")).withColumn("pages", telling_visits("pages")))
    whole = F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("hour", "pages"))), lambda h: h["pages"]))
    # Searching takes far longer than the size of the lists suggests, so small partitions are not merged.
    tasks = int(actions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return hours.repartition(tasks, "session_id").groupBy("session_id").agg(whole.alias("pages")).select("pages")


def count_sessions(sessions: DataFrame, pages: np.ndarray, sequences: np.ndarray) -> np.ndarray:
    """How many sessions contain each sequence; sequences hold places in the sorted ``pages``."""
    shared = sessions.sparkSession.sparkContext.broadcast((pages, Candidates(sequences)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages, candidates = shared.value
        counts = np.zeros(len(candidates.sequences), np.int64)
        for batch in batches:
            for visited in batch.column(0):
                visited = visited.values.to_numpy(zero_copy_only=False)
                at = np.minimum(np.searchsorted(pages, visited), len(pages) - 1)
                counts[candidates.contained_in(Landmarks(at[pages[at] == visited], len(pages)))] += 1
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["sequence", "sessions"])

    total = np.zeros(len(sequences), np.int64)
    counted = sessions.mapInArrow(count, "sequence long, sessions long").groupBy("sequence").agg(F.sum("sessions"))
    for sequence, n in counted.collect():
        total[sequence] = n
    return total


def longer_sequences(common: set[tuple[int, ...]]) -> np.ndarray:
    """Sequences of one page more, of which every part with one page left out is common."""
    following = {}
    for sequence in common:
        following.setdefault(sequence[:-1], []).append(sequence[-1])
    longer = ((*sequence, page) for sequence in common for page in following.get(sequence[1:], ()))
    kept = [s for s in longer if all(s[:i] + s[i + 1:] in common for i in range(1, len(s) - 1))]
    return np.array(sorted(kept), np.int64)


def frequent_page_sequences(actions: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Sequences of one to four pages that at least ``least_share`` of all sessions contain.

    Other pages may lie between those of a sequence.  Output: pages, sessions, share.  The
    result and the candidates of each length, which pass through the Spark driver, are as many
    as there are common sequences, not sessions.
    """
    spark = actions.sparkSession
    path = new_work_folder(spark, "session-visits")
    session_visits(actions).write.parquet(path)
    sessions = spark.read.schema("pages array<long>").parquet(path)
    total = sessions.count()
    least = least_share * total - 1e-9 * total
    single = (sessions.select(F.explode(F.array_distinct("pages")).alias("page")).groupBy("page").count()
              .where(F.col("count") >= least).orderBy("page").collect())
    pages = np.array([r.page for r in single], np.int64)
    found = [([r.page], r["count"], r["count"] / total) for r in single]
    candidates = np.array(list(product(range(len(pages)), repeat=2)), np.int64)
    for length in range(2, LONGEST + 1):
        if not len(candidates):
            break
        counts = count_sessions(sessions, pages, candidates)
        common = counts >= least
        found += [(pages[s].tolist(), int(n), int(n) / total) for s, n in zip(candidates[common], counts[common])]
        candidates = longer_sequences(set(map(tuple, candidates[common].tolist()))) if length < LONGEST else []
    return spark.createDataFrame(found, "pages array<long>, sessions long, share double")
