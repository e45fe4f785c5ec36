"""Replay a stored table as a stream, in arrival order, one slice after another.

A slice is a span of arrival time.  The table is stored once by slice, so that each slice is
read alone.  The slices are then appended to a feed folder one at a time, and the streaming
query runs to the end of the feed, from its own checkpoint, before the next one is added.  So
each trigger delivers one whole slice, however many files hold it, and no row ever overtakes an
earlier slice.

Nothing passes through the Spark driver but the list of slice numbers.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.time import interval_index

DAY_SECONDS = 86_400
SLICE = "_replay_slice"
T = TypeVar("T")


@dataclass
class Replay:
    """A table stored by slice under ``sliced_path``, the feed folder, and the slice numbers in order."""

    rows: DataFrame
    sliced_path: str
    feed_path: str
    slices: list[int]

    def run(self, job: Callable[[DataFrame], T]) -> T | None:
        """Feed slice after slice to ``job`` and return its last result.

        ``job`` gets the feed as a stream, must run it to its end (``availableNow``) and must
        use the same checkpoint every time.
        """
        spark, result = self.rows.sparkSession, None
        for number in self.slices:
            part = spark.read.schema(self.rows.schema).parquet(f"{self.sliced_path}/{SLICE}={number}")
            part.write.mode("append").parquet(self.feed_path)
            result = job(spark.readStream.schema(self.rows.schema).parquet(self.feed_path))
        return result


def prepare_replay(rows: DataFrame, feed_path: str, time_col: str = "arrival_time",
                   slice_seconds: int = DAY_SECONDS, slices: int | None = None) -> Replay:
    """Store ``rows`` by slice for an ordered replay; rows without a ``time_col`` are not delivered.

    A slice is one interval of ``slice_seconds``.  With ``slices``, neighbouring intervals are
    joined into up to that many slices of about the same number of rows.
    """
    rows = rows.where(F.col(time_col).isNotNull())
    number = interval_index(time_col, slice_seconds)
    if slices:
        shares = [i / slices for i in range(1, slices + 1)]
        cuts = rows.agg(F.percentile_approx(number, shares)).first()[0] or []
        number = sum(((number > cut).cast("int") for cut in sorted(set(cuts))), F.lit(0))
    # A new folder each time: a later replay can continue the same feed.
    sliced_path = f"{feed_path.rstrip('/')}-slices-{uuid.uuid4().hex[:12]}"
    rows.withColumn(SLICE, number).write.partitionBy(SLICE).parquet(sliced_path)
    stored = rows.sparkSession.read.schema(f"{SLICE} long").parquet(sliced_path)
    return Replay(rows, sliced_path, feed_path, sorted(r[0] for r in stored.distinct().collect()))


def run_to_end(query) -> None:
    """Wait for a query started with ``availableNow`` and re-raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
