import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from clickflow.functions import sql_functions
from clickflow.schemas import AD_CLICK_RECORD, PRODUCT_INFO, TIMED_LINE
from clickflow.session import new_work_folder
from clickflow.sources import catalog
from clickflow.sources.ad_clicks import parse_ad_clicks
from clickflow.sources.text_files import read_text_lines, write_delimited_text
from clickflow.streaming import jobs
from clickflow.streaming.ads import BlacklistJob
from clickflow.streaming.replay import prepare_replay
from clickflow.streaming.state import IncrementTable, LatestTable

EPOCH = dt.datetime(1970, 1, 1)


def test_increment_table_applies_each_batch_once(spark):
    table = IncrementTable(new_work_folder(spark, "t-inc"), ["k"], "load")
    first = spark.createDataFrame([(1, "a", 2), (1, "b", 1), (2, "a", 5)], "batch_id long, k string, count long")
    table.apply(first)
    table.apply(first)
    table.apply(spark.createDataFrame([(2, "a", 5), (3, "b", 4)], "batch_id long, k string, count long"))
    got = {r.k: r["count"] for r in table.read_totals(spark).collect()}
    assert got == {"a": 7, "b": 5}


def test_increment_table_rewrite_replaces_batch(spark):
    table = IncrementTable(new_work_folder(spark, "t-rw"), ["k"], "stream_batch")
    rows = spark.createDataFrame([(0, "a", 1), (1, "a", 2)], "stream_batch long, k string, count long")
    table.write_batch(rows.where("stream_batch = 0"), 0)
    table.write_batch(rows.where("stream_batch = 1"), 1)
    table.write_batch(rows.where("stream_batch = 1"), 1)
    assert table.read_totals(spark).collect()[0]["count"] == 3


def test_latest_table_keeps_newest_row(spark):
    table = LatestTable(new_work_folder(spark, "t-latest"), ["k"], "b", partition_by=["day"])
    rows = spark.createDataFrame(
        [(0, "x", "2026-03-01", 1), (1, "x", "2026-03-01", 4), (1, "y", "2026-03-02", 2)],
        "b long, k string, day string, v long")
    for b in (0, 1):
        table.write_batch(rows.where(f"b = {b}"), b)
    got = sorted((r.k, r.day, r.v) for r in table.read_latest(spark).collect())
    assert got == [("x", "2026-03-01", 4), ("y", "2026-03-02", 2)]


def test_catalog_table_declared_once_and_loads_append(spark):
    work = new_work_folder(spark, "t-catalog")
    # Made-up products; one name ends in a blank, one value is NULL and one is empty.
    products = spark.createDataFrame(
        [(1, "Desk Mat ", "self-operated"), (2, None, "marketplace"), (3, "Lamp", "")], PRODUCT_INFO)
    write_delimited_text(products.coalesce(1), f"{work}/file")
    name = f"products_{uuid.uuid4().hex[:6]}"
    assert catalog.create_external_table(spark, name, PRODUCT_INFO, f"{work}/table") is True
    assert catalog.create_external_table(spark, name, PRODUCT_INFO, f"{work}/other") is False
    catalog.load_into_table(spark, f"{work}/file", name)
    catalog.load_into_table(spark, f"{work}/file", name)
    rows = sorted(spark.table(name).collect(), key=lambda r: r.product_id)
    assert [tuple(r) for r in rows] == sorted([tuple(r) for r in products.collect()] * 2)


def test_scan_by_qualified_name_whatever_is_current(spark):
    db = f"db_{uuid.uuid4().hex[:6]}"
    catalog.create_database(spark, db)
    spark.createDataFrame([(1,)], "x int").write.saveAsTable(f"{db}.t")
    spark.catalog.setCurrentDatabase("default")
    assert catalog.scan_catalog_table(spark, db, "t").count() == 1
    assert spark.catalog.currentDatabase() == db
    with pytest.raises(ValueError):
        catalog.scan_catalog_table(spark, "no_such_db_x", "t")


def test_text_lines_keep_blanks_and_empty_lines(spark):
    work = new_work_folder(spark, "t-text")
    values = ["a b", "", "  ", "x\ty ", "é"]
    spark.createDataFrame([(v,) for v in values], "value string").coalesce(1).write.text(work)
    assert sorted(r.value for r in read_text_lines(spark, work).collect()) == sorted(values)


def test_registered_truncated_mean_merges_partials(spark):
    fn = sql_functions.register_truncated_mean(spark)
    spark.createDataFrame([(1, 30), (2, 34), (1, 12), (3, 53), (2, None)], "g int, age long") \
        .createOrReplaceTempView("t_ages")
    got = spark.sql(f"SELECT {fn}(s, n) AS a FROM (SELECT sum(age) s, count(age) n FROM t_ages GROUP BY g)").first().a
    assert got == 32


def test_sql_functions(spark):
    label = sql_functions.register_name_label(spark)
    age = sql_functions.register_constant_age(spark)
    rows = spark.sql(f"SELECT {label}(n) AS l, {age}(a) AS c FROM VALUES ('x', 3), (NULL, NULL) t(n, a)").collect()
    assert [(r.l, r.c) for r in rows] == [("Name：x", 18), ("Name：null", 18)]


def _timed(spark, rows):
    return spark.createDataFrame([(i, EPOCH + dt.timedelta(seconds=s), v)
                                  for i, (s, v) in enumerate(rows)], TIMED_LINE)


def test_window_sum_example(spark):
    lines = _timed(spark, [(0, "1"), (3, "2"), (6, "3"), (9, "4"), (4, "x")])
    got = sorted((int(r.window_end.replace(tzinfo=None).timestamp() - EPOCH.timestamp()), r.total)
                 for r in jobs.sliding_sums(lines).collect())
    assert got == [(3, 1), (6, 3), (9, 6), (12, 9), (15, 7), (18, 4)]


def test_window_word_example(spark):
    lines = _timed(spark, [(4, "w")])
    got = sorted((int(r.window_start.replace(tzinfo=None).timestamp() - EPOCH.timestamp()),
                  int(r.window_end.replace(tzinfo=None).timestamp() - EPOCH.timestamp()))
                 for r in jobs.sliding_word_counts(lines).collect())
    assert got == [(-3, 6), (3, 12)]


def test_blacklist_batches_are_idempotent(spark):
    # Made-up clicks of one user on one ad, split over three arrival intervals.
    work = new_work_folder(spark, "t-blacklist")
    base = dt.datetime(2026, 3, 1)
    ts = "1772323200000"

    def recs(user, n, minute):
        return [(0, 0, base + dt.timedelta(minutes=minute), f"{ts} A B {user} 1")] * n
    job = BlacklistJob(work, threshold=100)
    b0 = spark.createDataFrame(recs("u1", 99, 0), AD_CLICK_RECORD)
    b1 = spark.createDataFrame(recs("u1", 5, 10) + recs("u1", 7, 20), AD_CLICK_RECORD)
    b2 = spark.createDataFrame(recs("u1", 3, 30), AD_CLICK_RECORD)
    for batch_id, batch in enumerate([b0, b1, b1, b2]):
        job.process(batch, min(batch_id, 1) if batch_id < 3 else 2)  # batch 1 delivered twice
    bans = [tuple(r) for r in job.banned(spark).collect()]
    assert bans == [("u1", int(base.replace(tzinfo=dt.timezone.utc).timestamp()) // 600 + 1)]
    assert job.user_ad_counts(spark).first()["count"] == 104


def test_replay_runs_in_order_and_completely(spark):
    work = new_work_folder(spark, "t-replay")
    rows = [(i, EPOCH + dt.timedelta(days=i % 5, seconds=i), f"w{i % 3}") for i in range(40)]
    df = spark.createDataFrame(rows, TIMED_LINE)
    replay = prepare_replay(df.repartition(3), f"{work}/feed", slice_seconds=86_400)
    assert replay.slices == [0, 1, 2, 3, 4]
    seen = []

    def handle(batch, batch_id):
        seen.append(sorted({r.d for r in batch.select(F.to_date("arrival_time").alias("d")).collect()}))
    replay.run(lambda stream: stream.writeStream.option("checkpointLocation", f"{work}/cp")
               .trigger(availableNow=True).foreachBatch(handle).start().awaitTermination())
    flat = [d for batch in seen for d in batch]
    assert flat == sorted(flat) and len(seen) == 5


def test_blacklist_with_frequent_merges_matches_sql(spark):
    from clickflow.plans import ads
    from clickflow.sources.tables import read_table
    from tests.helpers import assert_same_rows, data_dir, duck_rows
    folder = data_dir("sf0.01")
    work = new_work_folder(spark, "t-blacklist-snap")
    job = BlacklistJob(f"{work}/state", threshold=20, fan_in=2)
    replay = prepare_replay(read_table(spark, folder, "ad_click_records"), f"{work}/feed", slice_seconds=2 * 86_400)
    replay.run(lambda records: job.run(records, f"{work}/checkpoint"))
    statements = ads.blacklist_sql(threshold=20)
    assert_same_rows(job.banned(spark), duck_rows(folder, statements["bans"]))
    assert_same_rows(job.user_ad_counts(spark), duck_rows(folder, statements["counts"]))


def test_apply_rerun_after_a_crash_before_the_ledger(spark):
    table = IncrementTable(new_work_folder(spark, "t-crash"), ["k"], "load")
    inc = spark.createDataFrame([(4, "a", 2), (5, "a", 3)], "batch_id long, k string, count long")
    table.write_batch(inc, 4)  # the data of a load written, its ledger entry lost
    table.apply(inc)
    table.apply(inc)
    assert table.read_totals(spark).first()["count"] == 5


def test_apply_rerun_with_an_earlier_batch_counts_once(spark):
    table = IncrementTable(new_work_folder(spark, "t-crash"), ["k"], "load")
    schema = "batch_id long, k string, count long"
    table.apply(spark.createDataFrame([], schema))
    table.write_batch(spark.createDataFrame([(4, "a", 2), (5, "a", 3)], schema), 4)  # died before the ledger
    table.apply(spark.createDataFrame([(3, "a", 1), (4, "a", 2), (5, "a", 3)], schema))
    assert table.read_totals(spark).first()["count"] == 6


def test_any_64_bit_time_is_kept(spark):
    # Made-up clicks whose clock is far off: 17 and 19 digits of milliseconds.
    times = ["99999999999999999", "9223372036854775807", "1772323200000"]
    rows = [(i, 0, EPOCH + dt.timedelta(minutes=i), f"{t} a c u{n} 1") for i, (t, n) in enumerate((t, n) for n in range(2) for t in times * 2)]
    records = spark.createDataFrame(rows, AD_CLICK_RECORD)
    clicks = parse_ad_clicks(records)
    assert clicks.count() == 12 and clicks.where("event_time is null and dt is null").count() == 8
    job = BlacklistJob(new_work_folder(spark, "t-far"), threshold=7, fan_in=2)
    for batch_id in range(3):
        later = records.withColumn("arrival_time", F.col("arrival_time") + F.expr(f"interval {batch_id} hours"))
        job.process(later, batch_id)
    got = {(r.dt, r.userid): r["count"] for r in job.user_ad_counts(spark).collect()}
    assert got[None, "u0"] == 8 and got["2026-03-01", "u0"] == 4
    assert {r.userid for r in job.banned(spark).collect()} == {"u0", "u1"}


def test_blacklist_refuses_records_out_of_order(spark):
    job = BlacklistJob(new_work_folder(spark, "t-order"))
    at = lambda hours: spark.createDataFrame([(1, 0, EPOCH + dt.timedelta(hours=hours), "1772323200000 a c u 1")], AD_CLICK_RECORD)
    job.process(at(2), 0)
    with pytest.raises(ValueError, match="arrival order"):
        job.process(at(1), 1)


def test_warehouse_tables_see_new_files(spark):
    from clickflow.plans import regional, warehouse
    from clickflow.sources.tables import read_table
    from tests.helpers import data_dir
    folder = new_work_folder(spark, "t-new-files")
    for name in ("visit_actions", "product_info", "city_info"):
        read_table(spark, data_dir("sf0.001"), name).write.parquet(f"{folder}/{name}.parquet")
    jobs = (regional.enrich_clicks, warehouse.scan_catalog_table)
    before = [job(spark, folder).count() for job in jobs]
    read_table(spark, data_dir("sf0.001"), "visit_actions").write.mode("append").parquet(f"{folder}/visit_actions.parquet")
    assert [job(spark, folder).count() for job in jobs] == [2 * n for n in before]


def test_delimited_text_keeps_text_or_fails(spark):
    from pyspark.sql.types import StringType, StructField, StructType
    from clickflow.sources.catalog import read_delimited
    from clickflow.sources.text_files import write_delimited_text
    schema = StructType([StructField("a", StringType()), StructField("b", StringType())])
    rows = [("x\ry", ""), (None, " b "), ('q"q', "t\tt"), ("\r", "\\n")]
    path = new_work_folder(spark, "t-text")
    write_delimited_text(spark.createDataFrame(rows, schema), path)
    assert sorted(map(repr, (tuple(r) for r in read_delimited(spark, path, schema).collect()))) == sorted(map(repr, rows))
    for lost in ("two\nlines", "\\N"):
        with pytest.raises(Exception, match="column b"):
            write_delimited_text(spark.createDataFrame([("a", lost)], schema), path)
