import pytest
from pyspark.sql import functions as F

from clickflow.functions.text import split_words
from clickflow.operators import ads as ad_ops
from clickflow.sources import visit_log
from clickflow.sources.ad_clicks import format_ad_clicks, parse_ad_clicks
from clickflow.schemas import AD_CLICK_RECORD, NUMBERED_LINE
from tests.helpers import data_dir


def test_word_split_rule(spark):
    # Made-up lines with double, leading and trailing blanks, a tab and a carriage return.
    df = spark.createDataFrame([("a  b  ",), (" a",), ("",), ("  ",), ("x\ty\r",)], "value string")
    got = [r.w for r in df.select(split_words("value").alias("w")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x\ty\r"]]


def test_visit_log_validity(spark):
    # Made-up log lines, some deliberately broken (short, non-numeric page, trailing CR).
    good = "2026-03-01_7_s1_3_2026-03-01 09:00:00_null_-1_-1_4,5_40,50_null_null_2"
    lines = spark.createDataFrame([
        (1, good), (2, good.rsplit("_", 1)[0]), (3, good.replace("_3_", "_x_", 1)),
        (4, good + "_extra"), (5, ""), (6, good + "\r"), (7, good + "___")], NUMBERED_LINE)
    parsed = visit_log.parse_visit_log(lines)
    reasons = {r.line_no: r.reason for r in parsed.collect()}
    assert reasons == {1: None, 2: "too_few_fields", 3: "bad_number", 4: None, 5: "too_few_fields",
                       6: "bad_number", 7: None}
    with pytest.raises(Exception, match="invalid visit-log line"):
        visit_log.parse_visit_log(lines, strict=True).collect()


def test_ad_click_round_trip_and_days(spark):
    # Made-up topic records, some deliberately malformed.
    rows = [(1, 0, None, "1704124800000 A B 7 9"), (2, 0, None, "1704124800000 A B 7 9  "),
            (3, 0, None, "1704124800000 A  B 7"), (4, 0, None, "2024-01-01T00:00 A B 7 9"),
            (5, 0, None, ""), (6, 0, None, "17 A B 7")]
    import datetime as dt
    t = dt.datetime(2026, 3, 1)
    records = spark.createDataFrame([(a, b, t, d) for a, b, _, d in rows], AD_CLICK_RECORD)
    clicks = parse_ad_clicks(records)
    assert sorted(r.record_id for r in clicks.collect()) == [1, 2]
    lines = {r.record_id: r.line for r in format_ad_clicks(clicks).collect()}
    assert lines == {1: "1704124800000 A B 7 9", 2: "1704124800000 A B 7 9"}
    local = parse_ad_clicks(records, zone="Asia/Shanghai").collect()
    assert {r.dt for r in clicks.collect()} == {"2024-01-01"}
    assert {r.dt for r in local} == {"2024-01-02"}


def test_blacklist_batch_rules(spark):
    import datetime as dt
    base = dt.datetime(2026, 3, 1, 0, 0, 0)
    ts = "1772323200000"  # 2026-03-01 00:00:00 UTC

    def recs(user, ad, n, minute):
        return [(0, 0, base + dt.timedelta(minutes=minute), f"{ts} A B {user} {ad}")] * n
    rows = (recs("u1", "1", 99, 0) + recs("u1", "1", 5, 10) + recs("u1", "1", 7, 20)
            + recs("u2", "1", 60, 0) + recs("u2", "2", 60, 10)
            + recs("u3", "1", 100, 0))
    clicks = parse_ad_clicks(spark.createDataFrame(rows, AD_CLICK_RECORD))
    bans = {r.userid: r.ban_batch for r in ad_ops.first_ban_batches(clicks).collect()}
    first = int(base.replace(tzinfo=dt.timezone.utc).timestamp()) // 600
    assert bans == {"u1": first + 1, "u3": first}
    kept = ad_ops.clicks_after_blacklist(clicks, ad_ops.first_ban_batches(clicks))
    counts = {(r.userid, r.adid): r["count"] for r in ad_ops.user_ad_daily_counts(kept).collect()}
    assert counts[("u1", "1")] == 104 and counts[("u2", "1")] == 60 and counts[("u3", "1")] == 100


def test_publish_round_trip_on_stored_topic(spark):
    from clickflow.sources.tables import read_table
    records = read_table(spark, data_dir("sf0.01"), "ad_click_records")
    clicks = parse_ad_clicks(records)
    lines = format_ad_clicks(clicks)
    joined = (lines.join(records.select("record_id", F.regexp_replace("value", " +$", "").alias("v"))
                         .dropDuplicates(["record_id"]), "record_id"))
    assert joined.where("line <> v").count() == 0
    reparsed = parse_ad_clicks(lines.select("record_id", F.col("line").alias("value"),
                                            F.lit(None).cast("timestamp").alias("arrival_time")))
    fields = ["record_id", "ts_ms", "area", "city", "userid", "adid"]
    assert reparsed.select(fields).exceptAll(clicks.select(fields)).count() == 0
    assert clicks.select(fields).exceptAll(reparsed.select(fields)).count() == 0


def test_strict_integer_lines(spark):
    from clickflow.streaming.jobs import strict_integer
    # Made-up number lines, most of them junk on purpose.
    values = ["12", "+7", "-3", "", " 7", "7 ", "7.0", "1e3", "0x1F", "NaN", "٣",
              "99999999999999999999", "-9223372036854775808"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [r.n for r in df.select(strict_integer(F.col("value")).alias("n")).collect()]
    assert got == [12, 7, -3, None, None, None, None, None, None, None, None, None,
                   -9223372036854775808]
