"""Page paths, next-page hops and page-to-page conversion over the visit-action log.

Within a session, rows are ordered by ``action_time`` as text and then ``page_id``; rows that
tie on both are interchangeable, so every result below is fully determined.

A session can be very large (a crawler session may hold a large share of all rows), so no
step sorts a whole session in one task.  Each session is cut into time buckets (a prefix of
``action_time``, by default the minute); the next page is found inside each bucket, and the
last row of a bucket takes the first page of the session's next bucket.  Cutting two texts
to the same prefix length never reverses their order, so bucket order agrees with row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MINUTE = 16  # length of the 'yyyy-MM-dd HH:mm' prefix of action_time


def _bucketed(actions: DataFrame, bucket_chars: int) -> DataFrame:
    return actions.select("session_id", "action_time", "page_id",
                          F.substring("action_time", 1, bucket_chars).alias("_bucket"))


def session_page_hops(actions: DataFrame, bucket_chars: int = MINUTE) -> DataFrame:
    """Every visit row with the page of the next row of its session (NULL for the last).

    Output: session_id, action_time, page_id, next_page_id.
    """
    # Rows without a key would be lost in the join below; dropping them here, and marking a
    # bucket's first row without a row number, leaves both sides of it the same shuffle.
    rows = _bucketed(actions, bucket_chars).where(F.col("session_id").isNotNull() & F.col("_bucket").isNotNull())
    in_bucket = Window.partitionBy("session_id", "_bucket").orderBy("action_time", "page_id")
    rows = (rows.withColumn("_next", F.lead("page_id").over(in_bucket))
            .withColumn("_is_first", F.lag(F.lit(1)).over(in_bucket).isNull()))
    firsts = rows.where("_is_first").select("session_id", "_bucket", F.col("page_id").alias("_first"))
    by_bucket = Window.partitionBy("session_id").orderBy("_bucket")
    firsts = firsts.select("session_id", "_bucket",
                           F.lead("_first").over(by_bucket).alias("_next_bucket_first"))
    return (rows.join(firsts, ["session_id", "_bucket"])
            .select("session_id", "action_time", "page_id",
                    F.coalesce("_next", "_next_bucket_first").alias("next_page_id")))


def session_page_paths(actions: DataFrame, bucket_chars: int = MINUTE) -> DataFrame:
    """Each session's pages in order, with the number of actions.

    Buckets are sorted in parallel first; the final step only concatenates sorted chunks.
    Output: session_id, pages (array<bigint>), action_count.
    """
    chunks = (_bucketed(actions, bucket_chars)
              .groupBy("session_id", "_bucket")
              .agg(F.array_sort(F.collect_list(F.struct("action_time", "page_id"))).alias("_items"))
              .select("session_id", "_bucket", F.col("_items.page_id").alias("_pages")))
    paths = (chunks.groupBy("session_id")
             .agg(F.array_sort(F.collect_list(F.struct("_bucket", "_pages"))).alias("_chunks")))
    pages = F.flatten(F.col("_chunks._pages"))
    return (paths.select("session_id", pages.alias("pages"))
            .withColumn("action_count", F.size("pages").cast("bigint")))


def page_visit_counts(actions: DataFrame) -> DataFrame:
    """Rows per page: the denominator of conversion rates.  Output: page_id, visits."""
    return actions.groupBy("page_id").agg(F.count(F.lit(1)).alias("visits"))


def page_transition_rates(actions: DataFrame, bucket_chars: int = MINUTE) -> DataFrame:
    """hops / visits for every observed pair of consecutive pages, a page to itself included.

    One scan: hops are counted per (page, next page) including the NULL next page of each
    session's last row, so the visits of a page are the sum over its group; only then are
    the NULL pairs dropped.  Output: from_page, to_page, hops, visits, rate.
    """
    pairs = (session_page_hops(actions, bucket_chars)
             .groupBy(F.col("page_id").alias("from_page"), F.col("next_page_id").alias("to_page"))
             .agg(F.count(F.lit(1)).alias("hops")))
    visits = F.sum("hops").over(Window.partitionBy("from_page"))
    return (pairs.withColumn("visits", visits)
            .where(F.col("to_page").isNotNull())
            .withColumn("rate", F.col("hops") / F.col("visits")))


def path_steps(path: Sequence[int]) -> list[tuple[int, int]]:
    """Consecutive steps of a page path: [1, 2, 3] gives (1, 2) and (2, 3)."""
    return list(zip(path[:-1], path[1:]))


def _in_steps(steps: Sequence[tuple[int, int]]) -> Column:
    cond = F.lit(False)
    for a, b in steps:
        cond = cond | ((F.col("from_page") == a) & (F.col("to_page") == b))
    return cond


def page_funnel_conversion(actions: DataFrame, path: Sequence[int] = (1, 2, 3, 4, 5, 6, 7),
                           bucket_chars: int = MINUTE) -> DataFrame:
    """Conversion of each consecutive step of ``path``: direct hops a->b over visits to a.

    Hops come from all pages, not only path pages (the visit 1, 9, 2 has no 1->2 hop); steps
    that never occur give no row.
    """
    steps = path_steps(list(path))
    return page_transition_rates(actions, bucket_chars).where(_in_steps(steps))
