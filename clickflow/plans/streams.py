"""Streaming jobs run end to end over a replay of the stored tables.

Each job replays its input table in arrival order, a fourth of it per trigger, until the table is
exhausted, and returns the final state or sink contents.  All folders live under the session's shared
checkpoint folder, one fresh folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.functions.time import interval_index
from clickflow.operators import words
from clickflow.operators import ads as ad_ops
from clickflow.operators.ads import BATCH_SECONDS
from clickflow.plans.ads import AREA_CITY_AD_COUNTS_SQL, PARSE_AD_CLICKS_SQL
from clickflow.sources.ad_clicks import parse_ad_clicks
from clickflow.session import new_work_folder
from clickflow.sources.tables import read_table
from clickflow.streaming import ads as ad_streams
from clickflow.streaming import jobs
from clickflow.streaming.replay import Replay, prepare_replay
from clickflow.streaming.state import IncrementTable, LatestTable

#: A replay is cut between arrival intervals into this many slices of about equal size.
REPLAY_SLICES = 4


def _replay(spark: SparkSession, folder: str, table: str, work: str) -> Replay:
    return prepare_replay(read_table(spark, folder, table), f"{work}/feed", slice_seconds=BATCH_SECONDS, slices=REPLAY_SLICES)


def stream_replay_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every ad-click record replayed once, tagged with its 10-minute arrival batch."""
    work = new_work_folder(spark, "replay-source")
    replay = _replay(spark, folder, "ad_click_records", work)
    batch_id = interval_index("arrival_time", BATCH_SECONDS)
    replay.run(lambda records: jobs.to_file_sink(records.withColumn("batch_id", batch_id), f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out")


def stream_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each streamed number line with its text repeated twice."""
    work = new_work_folder(spark, "stream-map")
    replay = _replay(spark, folder, "number_lines", work)
    replay.run(lambda lines: jobs.to_file_sink(jobs.doubled_lines(lines), f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out")


def stream_running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running word totals, every word emitted after each batch."""
    work = new_work_folder(spark, "running-word-count")
    replay = _replay(spark, folder, "word_lines", work)
    table = LatestTable(f"{work}/state", ["word"], "stream_batch")
    replay.run(lambda lines: jobs.upsert_latest(jobs.running_word_counts(lines), table, f"{work}/checkpoint",
                                                output_mode="complete"))
    return table.read_latest(spark, complete=True).select("word", "count")


def stream_batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts within each 3-second arrival interval; nothing carries over."""
    work = new_work_folder(spark, "batch-word-count")
    replay = _replay(spark, folder, "word_lines", work)
    table = IncrementTable(f"{work}/state", ["batch_start", "word"], "stream_batch")
    replay.run(lambda lines: jobs.add_increments(lines, table, lambda batch: words.timed_word_count(batch, 3),
                                                 f"{work}/checkpoint"))
    return table.read_totals(spark).select("batch_start", "word", "count")


def stream_window_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Words over 9-second arrival windows sliding every 6 seconds."""
    work = new_work_folder(spark, "window-word-count")
    replay = _replay(spark, folder, "word_lines", work)
    table = LatestTable(f"{work}/state", ["window_start", "window_end", "word"], "stream_batch")
    replay.run(lambda rows: jobs.upsert_latest(jobs.sliding_word_counts(rows), table, f"{work}/checkpoint"))
    return table.read_latest(spark).select("window_start", "window_end", "word", "count")


def stream_window_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum and count of integer lines over 9-second windows sliding every 3 seconds."""
    work = new_work_folder(spark, "window-sum")
    replay = _replay(spark, folder, "number_lines", work)
    table = LatestTable(f"{work}/state", ["window_start", "window_end"], "stream_batch")
    replay.run(lambda rows: jobs.upsert_latest(jobs.sliding_sums(rows), table, f"{work}/checkpoint"))
    return table.read_latest(spark).select("window_start", "window_end", "total", "n_values")


def stream_window_ad_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per ad over 9-second click-time windows sliding every 6 seconds."""
    work = new_work_folder(spark, "window-ad-counts")
    replay = _replay(spark, folder, "ad_click_records", work)
    table = LatestTable(f"{work}/state", ["window_start", "window_end", "adid"], "stream_batch")
    replay.run(lambda rows: jobs.upsert_latest(ad_streams.window_ad_counts(rows), table, f"{work}/checkpoint"))
    return table.read_latest(spark).select("window_start", "window_end", "adid", "count")


def stream_area_city_ad_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running click totals per day, area, city and ad, upserted after every batch."""
    work = new_work_folder(spark, "area-city-ad-counts")
    replay = _replay(spark, folder, "ad_click_records", work)
    replay.run(lambda records: ad_streams.run_area_city_ad_totals(records, work))
    return ad_streams.area_city_ad_table(work).read_latest(spark).select("dt", "area", "city", "adid", "count")


def ad_clicks_once(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid ad click once, however often its record was delivered."""
    work = new_work_folder(spark, "ad-clicks-once")
    replay = _replay(spark, folder, "ad_click_records", work)
    replay.run(lambda records: jobs.to_file_sink(ad_streams.clicks_once(records), f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out")


def ad_user_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's ad clicks grouped into visits that end after 30 idle minutes.

    Every micro-batch stores its clicks per user and half hour and reads nothing back.  Visits
    are told from these summaries, so a late click can still join two of them into one.
    """
    work = new_work_folder(spark, "ad-user-visits")
    replay = _replay(spark, folder, "ad_click_records", work)
    slots = IncrementTable(f"{work}/state", ["userid", "slot"], "stream_batch", value_col="clicks")
    replay.run(lambda records: jobs.add_increments(
        records, slots, lambda batch: ad_ops.click_slots(parse_ad_clicks(batch)), f"{work}/checkpoint"))
    return ad_ops.user_visits(slots.read_increments(spark))


def area_daily_ad_top3(spark: SparkSession, folder: str) -> DataFrame:
    """The three most-clicked ads per area and day, from the totals that the click stream keeps."""
    return ad_ops.area_daily_top_ads(stream_area_city_ad_counts(spark, folder), n=3)


def stream_area_city_ad_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch click increments per day, area, city and ad, written by a stream.

    Each micro-batch writes its increments, tagged with the 10-minute batch id, into its own
    partition of an increment table; a replayed micro-batch replaces what it wrote.
    """
    work = new_work_folder(spark, "area-city-ad-deltas")
    replay = _replay(spark, folder, "ad_click_records", work)
    table = IncrementTable(f"{work}/state", ["batch_id", "dt", "area", "city", "adid"],
                           "stream_batch")
    replay.run(lambda records: jobs.add_increments(
        records, table, lambda batch: ad_ops.area_city_ad_deltas(parse_ad_clicks(batch)), f"{work}/checkpoint"))
    return table.read_totals(spark).select("batch_id", "dt", "area", "city", "adid", "count")


def run_blacklist(spark: SparkSession, folder: str, threshold: int = 100) -> ad_streams.BlacklistJob:
    """Run the blacklist stream over a replay of the ad-click topic; returns the finished job."""
    work = new_work_folder(spark, "ad-blacklist")
    replay = _replay(spark, folder, "ad_click_records", work)
    job = ad_streams.BlacklistJob(f"{work}/state", threshold=threshold)
    replay.run(lambda records: job.run(records, checkpoint=f"{work}/checkpoint"))
    return job


def stream_ad_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Users banned by the self-updating blacklist, with the batch that banned them."""
    return run_blacklist(spark, folder).banned(spark)


def stream_user_ad_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day user/ad click counts kept by the blacklist job."""
    return run_blacklist(spark, folder).user_ad_counts(spark)


def stream_filtered_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks that pass the blacklist filter of their batch."""
    return run_blacklist(spark, folder).filtered_clicks(spark)


# --- Reference statements (DuckDB) -------------------------------------------------------

STREAM_REPLAY_SOURCE_SQL = """
SELECT record_id, topic_partition, timezone('UTC', arrival_time) AS arrival_time, value,
       epoch_us(arrival_time) // 600000000 AS batch_id
FROM ad_click_records"""

STREAM_MAP_SQL = """
SELECT line_id, timezone('UTC', arrival_time) AS arrival_time, value || value AS doubled
FROM number_lines"""

_WORDS = """
SELECT arrival_time,
       unnest(CASE WHEN value = '' THEN ['']
                   WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(value, ' '), ' ') END) AS word
FROM word_lines"""

STREAM_BATCH_WORD_COUNT_SQL = f"""
SELECT make_timestamp((epoch_us(arrival_time) // 3000000) * 3000000) AS batch_start,
       word, count(*) AS count
FROM ({_WORDS}) GROUP BY ALL"""


def _windows(time_expr: str, length_s: int, slide_s: int) -> str:
    us, L, S = time_expr, length_s * 1_000_000, slide_s * 1_000_000
    return (f"unnest(range(({us}) // {S} + 1, ({us} + {L}) // {S} + 1)) * {S}")


STREAM_WINDOW_WORD_COUNT_SQL = f"""
SELECT make_timestamp(e - 9000000) AS window_start, make_timestamp(e) AS window_end,
       word, count(*) AS count
FROM (SELECT word, {_windows('epoch_us(arrival_time)', 9, 6)} AS e FROM ({_WORDS}))
GROUP BY ALL"""

STREAM_WINDOW_SUM_SQL = f"""
WITH nums AS (
  SELECT arrival_time, TRY_CAST(value AS BIGINT) AS n FROM number_lines
  WHERE regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL)
SELECT make_timestamp(e - 9000000) AS window_start, make_timestamp(e) AS window_end,
       sum(n)::BIGINT AS total, count(*) AS n_values
FROM (SELECT n, {_windows('epoch_us(arrival_time)', 9, 3)} AS e FROM nums)
GROUP BY ALL"""

_CLICKS = """
WITH p AS (
  SELECT CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS parts
  FROM ad_click_records)
SELECT CAST(parts[1] AS BIGINT) * 1000 AS us, parts[5] AS adid FROM p
WHERE coalesce(len(parts) = 5 AND NOT list_contains(parts, '')
               AND regexp_full_match(parts[1], '[0-9]+')
               AND TRY_CAST(parts[1] AS BIGINT) IS NOT NULL, false)"""

STREAM_WINDOW_AD_COUNTS_SQL = f"""
SELECT make_timestamp(e - 9000000) AS window_start, make_timestamp(e) AS window_end,
       adid, count(*) AS count
FROM (SELECT adid, {_windows('us', 9, 6)} AS e FROM ({_CLICKS}))
GROUP BY ALL"""

AREA_DAILY_AD_TOP3_SQL = f"""
SELECT * FROM (
  SELECT dt, area, adid, sum(count)::BIGINT AS click_count,
         rank() OVER (PARTITION BY dt, area ORDER BY sum(count) DESC)::INTEGER AS rank
  FROM ({AREA_CITY_AD_COUNTS_SQL}) GROUP BY dt, area, adid)
WHERE rank <= 3"""

AD_CLICKS_ONCE_SQL = f"SELECT DISTINCT * FROM ({PARSE_AD_CLICKS_SQL})"

AD_USER_VISITS_SQL = f"""
WITH steps AS (
  SELECT userid, ts_ms, event_time, ts_ms - lag(ts_ms) OVER (PARTITION BY userid ORDER BY ts_ms) AS idle
  FROM ({PARSE_AD_CLICKS_SQL})),
numbered AS (
  SELECT *, count(*) FILTER (idle IS NULL OR idle >= 1800000)
            OVER (PARTITION BY userid ORDER BY ts_ms RANGE UNBOUNDED PRECEDING) AS visit
  FROM steps)
SELECT userid, min(event_time) AS first_click, max(event_time) AS last_click, count(*) AS clicks
FROM numbered GROUP BY userid, visit"""
