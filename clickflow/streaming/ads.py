"""Streaming ad analytics: running area/city/ad totals and the self-updating blacklist.

The blacklist feeds back into its own input: a user banned by one micro-batch has their
later clicks dropped.  A streaming aggregate cannot express that, so the job runs in
``foreachBatch`` against three tables kept in the job folder:

* ``user_ad_count`` -- click counts per (dt, userid, adid);
* ``black_list`` -- banned users with the arrival interval (``ban_batch``) that banned them;
  rows are only ever added;
* ``filtered_clicks`` -- the clicks that survived the filter.

The first two are read back by every batch and are kept as a log merged in levels
(:mod:`clickflow.streaming.merged_state`), so a batch costs the same however long the stream
has run.

Batch ``N`` reads only what batches before ``N`` wrote and then overwrites its own
folders, so a retried or redelivered batch leaves every table as it was.  Within one
micro-batch the logical batches (arrival intervals, default 10 minutes) are processed in
interval order with set operations: a user's ban interval is the first interval whose
running count for some (dt, adid) reaches the threshold, and their clicks from later
intervals are dropped.  The result is the same however intervals are grouped into
micro-batches, as long as the stream delivers them in arrival order; a batch with intervals
older than those already counted fails instead of giving wrong bans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from clickflow.operators.ads import BATCH_SECONDS, BLACKLIST_THRESHOLD, with_batch_id
from clickflow.sources.ad_clicks import ad_click_rejects, parse_ad_clicks
from clickflow.streaming.merged_state import MergedState
from clickflow.streaming.replay import run_to_end
from clickflow.streaming.state import BatchPartitionedTable

KEYS = ["dt", "userid", "adid"]
SPARK_BATCH = "stream_batch"
BAN_SCHEMA = StructType([StructField("userid", StringType()), StructField("ban_batch", LongType())])
COUNT_SCHEMA = StructType([*(StructField(k, StringType()) for k in KEYS), StructField("count", LongType())])
KEPT_SCHEMA = StructType([StructField(n, LongType() if n in ("record_id", "batch_id") else StringType())
                          for n in ("record_id", "batch_id", "dt", "area", "city", "userid", "adid")])
AREA_KEYS = ["dt", "area", "city", "adid"]
AREA_SCHEMA = StructType([*(StructField(k, StringType()) for k in AREA_KEYS), StructField("count", LongType())])
REJECT_SCHEMA = StructType([StructField("record_id", LongType()),
                            StructField("arrival_time", TimestampType()),
                            StructField("value", StringType())])


def _same_keys():
    """Join condition between KEYS and their underscored names; a day may be NULL."""
    return (F.col("dt").eqNullSafe(F.col("_dt")) & (F.col("userid") == F.col("_userid"))
            & (F.col("adid") == F.col("_adid")))


class BlacklistJob:
    """The click-fraud blacklist over a stream of raw ad-click records."""

    def __init__(self, folder: str, threshold: int = BLACKLIST_THRESHOLD,
                 interval_seconds: int = BATCH_SECONDS, zone: str = "UTC", fan_in: int = 4):
        self.folder = folder.rstrip("/")
        self.threshold = threshold
        self.interval_seconds = interval_seconds
        self.zone = zone
        self.counts = MergedState(f"{self.folder}/user_ad_count", COUNT_SCHEMA, KEYS, F.sum, fan_in)
        self.bans = MergedState(f"{self.folder}/black_list", BAN_SCHEMA, ["userid"], F.min, fan_in)
        self.kept = BatchPartitionedTable(f"{self.folder}/filtered_clicks", [], SPARK_BATCH,
                                           schema=KEPT_SCHEMA)
        self.rejects = BatchPartitionedTable(f"{self.folder}/rejects", [], SPARK_BATCH,
                                              schema=REJECT_SCHEMA)

    # -- state readers ------------------------------------------------------------------
    def banned(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        return self.bans.read_latest(spark, before)

    def user_ad_counts(self, spark: SparkSession) -> DataFrame:
        return self.counts.read_latest(spark)

    def filtered_clicks(self, spark: SparkSession) -> DataFrame:
        return self.kept.read_rows(spark).drop(SPARK_BATCH)

    # -- one micro-batch ------------------------------------------------------------------
    def process(self, records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        records = records.persist()
        held = [records]
        try:
            clicks = with_batch_id(parse_ad_clicks(records, self.zone), self.interval_seconds)
            # The days a micro-batch touches are a short list: click lateness is bounded by days.
            first, last, days = clicks.agg(F.min("batch_id"), F.max("batch_id"), F.collect_set("dt")).first()
            done = self.counts.manifest_before(spark, batch_id).mark
            if first is not None and done is not None and first < done:
                raise ValueError(f"batch {batch_id} holds arrival interval {first}, but interval {done} was already "
                                 "counted; the blacklist needs its records in arrival order")
            self.rejects.write_batch(ad_click_rejects(records), batch_id)
            prior_bans = self.banned(spark, before=batch_id)
            pb = prior_bans.select(F.col("userid").alias("_uid"), F.col("ban_batch").alias("_ban"))
            # Clicks of users banned in an earlier interval are dropped.
            clicks = clicks.join(pb, (F.col("userid") == F.col("_uid"))
                                 & (F.col("_ban") < F.col("batch_id")), "left_anti").persist()
            held.append(clicks)
            per_interval = (clicks.groupBy(*KEYS, "batch_id")
                            .agg(F.count(F.lit(1)).alias("n")))
            prior = self.counts.read_latest(spark, batch_id, F.col("dt").isin(days) | F.col("dt").isNull())
            prior = prior.select(*(F.col(k).alias(f"_{k}") for k in KEYS), F.col("count").alias("prior"))
            running = (F.coalesce(F.col("prior"), F.lit(0))
                       + F.sum("n").over(Window.partitionBy(*KEYS).orderBy("batch_id")
                                         .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            reached = (per_interval.join(prior, _same_keys(), "left")
                       .withColumn("running", running)
                       .where(F.col("running") >= self.threshold))
            new_bans = (reached.groupBy("userid").agg(F.min("batch_id").alias("ban_batch"))
                        .join(prior_bans.select("userid"), "userid", "left_anti")).persist()
            held.append(new_bans)
            nb = new_bans.select(F.col("userid").alias("_uid"), F.col("ban_batch").alias("_ban"))
            # Clicks after a user's ban interval within this micro-batch are dropped too.
            kept = clicks.join(nb, (F.col("userid") == F.col("_uid"))
                               & (F.col("_ban") < F.col("batch_id")), "left_anti").persist()
            held.append(kept)
            self.kept.write_batch(kept.select("record_id", "batch_id", "dt", "area", "city",
                                              "userid", "adid"), batch_id)
            self.bans.write_batch(new_bans, batch_id)
            mark = done if last is None else last
            self.counts.write_batch(kept.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("count")), batch_id, mark)
        finally:
            for df in reversed(held):
                df.unpersist()

    def run(self, records: DataFrame, checkpoint: str | None = None, wait: bool = True):
        """Start the job on a stream of raw records (record_id, arrival_time, value, ...)."""
        q = (records.writeStream.option("checkpointLocation", checkpoint or f"{self.folder}/checkpoint")
             .trigger(availableNow=True).foreachBatch(self.process).start())
        if wait:
            run_to_end(q)
        return q


def clicks_once(records: DataFrame, zone: str = "UTC", copies_within: str = "10 minutes") -> DataFrame:
    """The stream's valid clicks without redelivered records.

    A record is known by its record_id and arrival_time.  It is forgotten once records that
    arrived ``copies_within`` later have been read, so the state stays as small as the traffic
    of that span; the stream must deliver records in order of arrival up to that delay.  The
    time of the click plays no part, so old clicks are kept.
    """
    return parse_ad_clicks(records.withWatermark("arrival_time", copies_within)
                           .dropDuplicates(["record_id", "arrival_time"]), zone)


def area_city_ad_totals(records: DataFrame, zone: str = "UTC") -> DataFrame:
    """Streaming running totals per (dt, area, city, adid); no blacklist, late rows kept."""
    return (parse_ad_clicks(records, zone)
            .groupBy("dt", "area", "city", "adid").agg(F.count(F.lit(1)).alias("count")))


def area_city_ad_table(folder: str) -> MergedState:
    """The state that :func:`run_area_city_ad_totals` keeps under ``folder``; totals only grow."""
    return MergedState(f"{folder}/area_city_ad_count", AREA_SCHEMA, AREA_KEYS, F.max)


def run_area_city_ad_totals(records: DataFrame, folder: str, zone: str = "UTC",
                            wait: bool = True) -> tuple[MergedState, object]:
    """Upsert absolute running totals into the state under ``folder`` after every batch."""
    table = area_city_ad_table(folder)
    q = (area_city_ad_totals(records, zone).writeStream
         .option("checkpointLocation", f"{folder}/checkpoint").outputMode("update")
         .trigger(availableNow=True).foreachBatch(table.write_batch).start())
    if wait:
        run_to_end(q)
    return table, q


def window_ad_counts(records: DataFrame, length: str = "9 seconds", slide: str = "6 seconds",
                     start: str = "3 seconds", watermark: str | None = None) -> DataFrame:
    """Clicks per ad over sliding event-time windows ending on multiples of the slide."""
    clicks = parse_ad_clicks(records)
    if watermark:
        clicks = clicks.withWatermark("event_time", watermark)
    w = F.window("event_time", length, slide, start)
    return (clicks.groupBy(w.alias("_w"), "adid").agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    "adid", "count"))
