"""Batch jobs over the ad-click topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.time import epoch_ms_to_day
from clickflow.operators import ads
from clickflow.session import new_work_folder
from clickflow.sources import ad_clicks
from clickflow.sources.tables import read_table
from clickflow.streaming.state import IncrementTable

LOCAL_ZONE = "Asia/Shanghai"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ad_click_records")


def _clicks(spark: SparkSession, folder: str) -> DataFrame:
    return ad_clicks.parse_ad_clicks(_records(spark, folder))


def parse_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Typed clicks with event time and UTC day, one per delivered valid record."""
    return _clicks(spark, folder)


def ad_click_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Records that do not parse into the five fields."""
    return ad_clicks.ad_click_rejects(_records(spark, folder))


def epoch_to_day(spark: SparkSession, folder: str) -> DataFrame:
    """Click days in UTC and in the configured local zone."""
    return _clicks(spark, folder).select(
        "record_id", "ts_ms", F.col("dt").alias("dt_utc"),
        epoch_ms_to_day("ts_ms", LOCAL_ZONE).alias("dt_local"))


def publish_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks formatted back into topic lines (the payload that is published)."""
    return ad_clicks.format_ad_clicks(_clicks(spark, folder))


def user_ad_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per day, user and ad, before any blacklist."""
    return ads.user_ad_daily_counts(_clicks(spark, folder))


def upsert_add_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every batch's increments twice (as after a retry) to an additive state table.

    The table records applied batch ids; a batch already applied changes nothing.
    Returns the final state: one row per key with the summed count.
    """
    table = IncrementTable(new_work_folder(spark, "area-city-ad-counts"),
                           keys=["dt", "area", "city", "adid"], batch_col="load")
    deltas = ads.area_city_ad_deltas(_clicks(spark, folder))
    table.apply(deltas, "batch_id")
    table.apply(deltas, "batch_id")
    return table.read_totals(spark)


def blacklist_bans(spark: SparkSession, folder: str, threshold: int = 100) -> DataFrame:
    """Batch form of the blacklist: each banned user with the batch that banned them.

    Computes over the whole stored topic what the streaming blacklist computes batch by
    batch, for audits and for backfilling the ban table after a change of threshold.
    """
    return ads.first_ban_batches(_clicks(spark, folder), threshold)


# --- Reference statements (DuckDB) -------------------------------------------------------

_PARSE = """
p AS (
  SELECT record_id, arrival_time, value,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS parts
  FROM ad_click_records),
v AS (
  SELECT *, coalesce(len(parts) = 5 AND NOT list_contains(parts, '')
                     AND regexp_full_match(parts[1], '[0-9]+')
                     AND TRY_CAST(parts[1] AS BIGINT) IS NOT NULL, false) AS ok
  FROM p),
clicks AS (
  SELECT record_id, arrival_time, CAST(parts[1] AS BIGINT) AS ts_ms,
         epoch_ms(CAST(parts[1] AS BIGINT)) AS event_time,
         strftime(epoch_ms(CAST(parts[1] AS BIGINT)), '%Y-%m-%d') AS dt,
         parts[2] AS area, parts[3] AS city, parts[4] AS userid, parts[5] AS adid,
         epoch_us(arrival_time) // 600000000 AS batch_id
  FROM v WHERE ok)"""

PARSE_AD_CLICKS_SQL = f"""
WITH {_PARSE.strip()}
SELECT record_id, timezone('UTC', arrival_time) AS arrival_time, ts_ms, event_time, dt,
       area, city, userid, adid
FROM clicks"""

AD_CLICK_REJECTS_SQL = f"""
WITH {_PARSE.strip()}
SELECT record_id, timezone('UTC', arrival_time) AS arrival_time, value FROM v WHERE NOT ok"""

EPOCH_TO_DAY_SQL = f"""
WITH {_PARSE.strip()}
SELECT record_id, ts_ms, dt AS dt_utc,
       strftime(timezone('{LOCAL_ZONE}', to_timestamp(ts_ms // 1000)), '%Y-%m-%d') AS dt_local
FROM clicks"""

PUBLISH_AD_CLICKS_SQL = f"""
WITH {_PARSE.strip()}
SELECT record_id, concat_ws(' ', CAST(ts_ms AS VARCHAR), area, city, userid, adid) AS line
FROM clicks"""

USER_AD_DAILY_COUNTS_SQL = f"""
WITH {_PARSE.strip()}
SELECT dt, userid, adid, count(*) AS count FROM clicks GROUP BY ALL"""

AREA_CITY_AD_COUNTS_SQL = f"""
WITH {_PARSE.strip()}
SELECT dt, area, city, adid, count(*) AS count FROM clicks GROUP BY ALL"""

STREAM_AREA_CITY_AD_DELTAS_SQL = f"""
WITH {_PARSE.strip()}
SELECT batch_id, dt, area, city, adid, count(*) AS count FROM clicks GROUP BY ALL"""

_BANS = """
per_batch AS (
  SELECT dt, userid, adid, batch_id, count(*) AS n FROM clicks GROUP BY ALL),
running AS (
  SELECT *, sum(n) OVER (PARTITION BY dt, userid, adid ORDER BY batch_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
  FROM per_batch),
bans AS (
  SELECT userid, min(batch_id) AS ban_batch FROM running WHERE total >= {threshold} GROUP BY userid),
kept AS (
  SELECT c.* FROM clicks c
  WHERE NOT EXISTS (SELECT 1 FROM bans b WHERE b.userid = c.userid AND b.ban_batch < c.batch_id))"""


def blacklist_sql(threshold: int = 100) -> dict[str, str]:
    """Statements of the blacklist outputs (bans, kept counts, kept clicks) for ``threshold``."""
    head = f"WITH {_PARSE.strip()},\n{_BANS.strip().format(threshold=threshold)}\n"
    return {
        "bans": head + "SELECT userid, ban_batch FROM bans",
        "counts": head + "SELECT dt, userid, adid, count(*) AS count FROM kept GROUP BY ALL",
        "clicks": head + "SELECT record_id, batch_id, dt, area, city, userid, adid FROM kept",
    }


STREAM_AD_BLACKLIST_SQL = blacklist_sql()["bans"]
STREAM_USER_AD_COUNTS_SQL = blacklist_sql()["counts"]
STREAM_FILTERED_AD_CLICKS_SQL = blacklist_sql()["clicks"]
