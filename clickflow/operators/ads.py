"""Batch aggregates over parsed ad clicks, and the exact batch form of the blacklist.

Micro-batches of the ad stream are fixed intervals of arrival time (default 10 minutes);
``batch_id`` is the interval index since the epoch.  Everything here is a grouped count that
Spark combines map-side, so the few bot users that click far more than anyone else are
absorbed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.time import floor_div, interval_index, storable_ms

BATCH_SECONDS = 600
BLACKLIST_THRESHOLD = 100
#: A visit ends after this idle time.
IDLE_MS = 30 * 60 * 1000


def with_batch_id(df: DataFrame, interval_seconds: int = BATCH_SECONDS,
                  time_col: str = "arrival_time") -> DataFrame:
    return df.withColumn("batch_id", interval_index(time_col, interval_seconds))


def user_ad_daily_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (dt, userid, adid) before any blacklist.  Output: dt, userid, adid, count."""
    return clicks.groupBy("dt", "userid", "adid").agg(F.count(F.lit(1)).alias("count"))


def area_city_ad_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (dt, area, city, adid).  Output: dt, area, city, adid, count."""
    return clicks.groupBy("dt", "area", "city", "adid").agg(F.count(F.lit(1)).alias("count"))


def area_daily_top_ads(totals: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most-clicked ads per area and day, ties kept, from (dt, area, city, adid, count).

    Output: dt, area, adid, click_count, rank.
    """
    per_area = totals.groupBy("dt", "area", "adid").agg(F.sum("count").alias("click_count"))
    best_first = Window.partitionBy("dt", "area").orderBy(F.desc("click_count"))
    return per_area.withColumn("rank", F.rank().over(best_first)).where(F.col("rank") <= n)


def click_slots(clicks: DataFrame, idle_ms: int = IDLE_MS) -> DataFrame:
    """Clicks summed up per user and slot of ``idle_ms``: userid, slot, first_ms, last_ms, clicks.

    Clicks of one slot always belong to one visit, so visits can be told from these rows alone.
    Summaries of different batches can be put together in any order.
    """
    return (clicks.groupBy("userid", floor_div("ts_ms", idle_ms).alias("slot"))
            .agg(F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"), F.count(F.lit(1)).alias("clicks")))


def user_visits(slots: DataFrame, idle_ms: int = IDLE_MS) -> DataFrame:
    """Visits of each user from the summaries of :func:`click_slots`.

    A click less than ``idle_ms`` after the one before it, by click time, belongs to the same
    visit.  However often a user clicks, a day gives no more than 86,400,000 / ``idle_ms``
    summaries to put in order.  Output: userid, first_click, last_click (NULL outside the
    years 1 to 9999), clicks.
    """
    merged = slots.groupBy("userid", "slot").agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"),
                                                 F.sum("clicks").alias("clicks"))
    in_order = Window.partitionBy("userid").orderBy("slot")
    idle = F.col("first_ms") - F.lag("last_ms").over(in_order)
    return (merged.withColumn("begins", F.when(idle < idle_ms, 0).otherwise(1))
            .withColumn("visit", F.sum("begins").over(in_order))
            .groupBy("userid", "visit").agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"),
                                            F.sum("clicks").alias("clicks"))
            .select("userid", F.timestamp_millis(storable_ms("first_ms")).alias("first_click"),
                    F.timestamp_millis(storable_ms("last_ms")).alias("last_click"), "clicks"))


def area_city_ad_deltas(clicks: DataFrame, interval_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Per-batch increments per (batch_id, dt, area, city, adid)."""
    return (with_batch_id(clicks, interval_seconds)
            .groupBy("batch_id", "dt", "area", "city", "adid")
            .agg(F.count(F.lit(1)).alias("count")))


def first_ban_batches(clicks: DataFrame, threshold: int = BLACKLIST_THRESHOLD,
                      interval_seconds: int = BATCH_SECONDS) -> DataFrame:
    """For each user who is ever banned, the batch that bans them.

    A user's clicks all count until their ban, so the ban batch is the first batch in which
    one of the user's running (dt, adid) counts reaches the threshold.  Counts are first
    reduced to one row per (dt, userid, adid, batch), so the running sum runs over batches
    rather than raw clicks and a hot user never reaches a task whole.
    Output: userid, ban_batch.
    """
    per_batch = (with_batch_id(clicks, interval_seconds)
                 .groupBy("dt", "userid", "adid", "batch_id").agg(F.count(F.lit(1)).alias("n")))
    running = F.sum("n").over(Window.partitionBy("dt", "userid", "adid").orderBy("batch_id")
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (per_batch.withColumn("running", running)
            .where(F.col("running") >= threshold)
            .groupBy("userid").agg(F.min("batch_id").alias("ban_batch")))


def clicks_after_blacklist(clicks: DataFrame, bans: DataFrame,
                           interval_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Clicks kept by the blacklist: those of users not banned before the click's batch.

    ``bans`` holds (userid, ban_batch); clicks in the banning batch itself are kept.
    """
    b = bans.select(F.col("userid").alias("_uid"), "ban_batch")
    with_ids = with_batch_id(clicks, interval_seconds)
    return (with_ids.join(b, (F.col("userid") == F.col("_uid"))
                          & (F.col("ban_batch") < F.col("batch_id")), "left_anti"))
