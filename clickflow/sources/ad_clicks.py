"""Ad-click topic records: parse ``ts area city userid adid`` lines, quarantine bad ones.

A record's value is cut at every single blank and trailing empty pieces are dropped.  It is
valid when exactly five pieces remain, none empty, and the first (epoch milliseconds) is
ASCII digits fitting a signed 64-bit integer.  The same expressions serve batch tables and
streams, so a stream parses exactly as its batch form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.numbers import parse_int64
from clickflow.functions.text import split_dropping_trailing, with_column_once
from clickflow.functions.time import epoch_ms_to_day, storable_ms

FIELDS = ("ts", "area", "city", "userid", "adid")


def _pieces() -> Column:
    return split_dropping_trailing(F.col("value"), " ")


def _is_valid(pieces: Column) -> Column:
    return ((F.size(pieces) == len(FIELDS))
            & ~F.array_contains(pieces, "")
            & parse_int64(F.get(pieces, 0), sign="").isNotNull())


def with_validity(records: DataFrame) -> DataFrame:
    split = with_column_once(records, "_pieces", _pieces())
    return split.withColumn("_valid", F.coalesce(_is_valid(F.col("_pieces")), F.lit(False)))


def parse_ad_clicks(records: DataFrame, zone: str = "UTC") -> DataFrame:
    """Valid records as typed clicks, every delivered copy kept.

    Output: record_id, arrival_time, ts_ms, event_time, dt, area, city, userid, adid.
    ``dt`` is the click's calendar day in ``zone``.  Any 64-bit ``ts`` is valid; where it lies
    outside the years 1 to 9999, event_time and dt are NULL.
    """
    p = F.col("_pieces")
    ts_ms = parse_int64(F.get(p, 0), sign="")
    return (with_validity(records).where("_valid")
            .select("record_id", "arrival_time", ts_ms.alias("ts_ms"),
                    F.get(p, 1).alias("area"), F.get(p, 2).alias("city"),
                    F.get(p, 3).alias("userid"), F.get(p, 4).alias("adid"))
            .select("record_id", "arrival_time", "ts_ms",
                    F.timestamp_millis(storable_ms("ts_ms")).alias("event_time"),
                    epoch_ms_to_day("ts_ms", zone).alias("dt"),
                    "area", "city", "userid", "adid"))


def ad_click_rejects(records: DataFrame) -> DataFrame:
    """Records that do not parse, unchanged: record_id, arrival_time, value."""
    return with_validity(records).where(~F.col("_valid")).select("record_id", "arrival_time", "value")


def format_ad_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks back to topic lines: record_id and ``ts area city userid adid``."""
    line = F.concat_ws(" ", F.col("ts_ms").cast("string"), "area", "city", "userid", "adid")
    return clicks.select("record_id", line.alias("line"))


def publish_ad_clicks(lines: DataFrame, servers: str, topic: str) -> None:
    """Publish formatted lines to a Kafka topic, one record per line (needs the Kafka connector)."""
    (lines.select(F.col("record_id").cast("string").alias("key"), F.col("line").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())
