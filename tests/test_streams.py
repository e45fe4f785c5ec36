import pytest

from clickflow.plans import ads, streams
from tests.helpers import assert_same_rows, data_dir, duck_rows


def test_blacklist_feedback_with_a_low_threshold(spark):
    # The stored sf0.01 topic never reaches 100 clicks per user, ad and day; a lower threshold
    # makes bans happen mid-stream so the feedback on later batches is exercised.
    folder = data_dir("sf0.01")
    statements = ads.blacklist_sql(threshold=20)
    job = streams.run_blacklist(spark, folder, threshold=20)
    bans = duck_rows(folder, statements["bans"])
    assert len(bans) > 0
    assert_same_rows(job.banned(spark), bans)
    assert_same_rows(job.user_ad_counts(spark), duck_rows(folder, statements["counts"]))
    assert_same_rows(job.filtered_clicks(spark), duck_rows(folder, statements["clicks"]))
    assert_same_rows(ads.blacklist_bans(spark, folder, threshold=20), bans)


def _drop_last_commit(checkpoint):
    import os
    commits = os.path.join(checkpoint.removeprefix("file:"), "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.remove(path)


def _halves(spark, folder, table):
    from pyspark.sql import functions as F
    from clickflow.sources.tables import read_table
    df = read_table(spark, folder, table)
    cut = df.agg(F.percentile_approx("arrival_time", 0.5)).first()[0]
    return df.where(F.col("arrival_time") < cut), df.where(F.col("arrival_time") >= cut)


def test_blacklist_resumes_and_ignores_a_redelivered_batch(spark):
    from clickflow.session import new_work_folder
    from clickflow.streaming.ads import BlacklistJob
    from clickflow.streaming.replay import prepare_replay
    folder = data_dir("sf0.01")
    work = new_work_folder(spark, "t-blacklist-restart")
    first, second = _halves(spark, folder, "ad_click_records")
    job = BlacklistJob(f"{work}/state", threshold=20)
    checkpoint = f"{work}/checkpoint"
    prepare_replay(first, f"{work}/feed", slice_seconds=864_000).run(lambda r: job.run(r, checkpoint))
    _drop_last_commit(checkpoint)  # as if the query died before committing its last batch
    job = BlacklistJob(f"{work}/state", threshold=20)
    prepare_replay(second, f"{work}/feed", slice_seconds=864_000).run(lambda r: job.run(r, checkpoint))
    statements = ads.blacklist_sql(threshold=20)
    assert_same_rows(job.banned(spark), duck_rows(folder, statements["bans"]))
    assert_same_rows(job.user_ad_counts(spark), duck_rows(folder, statements["counts"]))


def test_area_city_totals_resume_after_a_stop(spark):
    from clickflow.session import new_work_folder
    from clickflow.streaming.ads import run_area_city_ad_totals
    from clickflow.streaming.replay import prepare_replay
    folder = data_dir("sf0.01")
    work = new_work_folder(spark, "t-totals-restart")
    first, second = _halves(spark, folder, "ad_click_records")
    run = lambda records: run_area_city_ad_totals(records, work)
    prepare_replay(first, f"{work}/feed", slice_seconds=864_000).run(run)
    _drop_last_commit(f"{work}/checkpoint")
    table, _ = prepare_replay(second, f"{work}/feed", slice_seconds=864_000).run(run)
    assert_same_rows(table.read_latest(spark).select("dt", "area", "city", "adid", "count"),
                     duck_rows(folder, ads.AREA_CITY_AD_COUNTS_SQL))


def test_stream_and_batch_publish_the_same_lines(spark):
    from clickflow.session import new_work_folder
    from clickflow.sources.ad_clicks import format_ad_clicks, parse_ad_clicks
    from clickflow.sources.tables import read_table
    from clickflow.streaming import jobs
    from clickflow.streaming.replay import prepare_replay
    folder = data_dir("odd")
    work = new_work_folder(spark, "t-publish-stream")
    records = read_table(spark, folder, "ad_click_records")
    prepare_replay(records, f"{work}/feed", slice_seconds=864_000).run(lambda stream: jobs.to_file_sink(
        format_ad_clicks(parse_ad_clicks(stream)), f"{work}/out", f"{work}/checkpoint"))
    streamed = spark.read.parquet(f"{work}/out")
    batch = format_ad_clicks(parse_ad_clicks(records))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_bans_do_not_depend_on_the_topics_files(spark):
    from clickflow.session import new_work_folder
    from clickflow.sources.tables import read_table
    folder, split = data_dir("sf0.01"), new_work_folder(spark, "t-split-topic")
    (read_table(spark, folder, "ad_click_records").repartition(7, "topic_partition")
     .write.parquet(f"{split}/ad_click_records.parquet"))
    job, statements = streams.run_blacklist(spark, split, threshold=20), ads.blacklist_sql(threshold=20)
    assert_same_rows(job.banned(spark), duck_rows(folder, statements["bans"]))
    assert_same_rows(job.user_ad_counts(spark), duck_rows(folder, statements["counts"]))
    assert_same_rows(job.filtered_clicks(spark), duck_rows(folder, statements["clicks"]))


def test_records_are_forgotten_and_a_restart_repeats_none(spark):
    from clickflow.session import new_work_folder
    from clickflow.streaming import jobs
    from clickflow.streaming.ads import clicks_once
    from clickflow.streaming.replay import prepare_replay
    folder = data_dir("sf0.01")
    work = new_work_folder(spark, "t-once")
    first, second = _halves(spark, folder, "ad_click_records")
    progress = []

    def run(records):
        query = jobs.to_file_sink(clicks_once(records), f"{work}/out", f"{work}/checkpoint")
        progress.extend(p["stateOperators"][0] for p in query.recentProgress if p["stateOperators"])

    prepare_replay(first, f"{work}/feed", slice_seconds=4 * 86_400).run(run)
    _drop_last_commit(f"{work}/checkpoint")
    prepare_replay(second, f"{work}/feed", slice_seconds=4 * 86_400).run(run)
    assert_same_rows(spark.read.parquet(f"{work}/out"), duck_rows(folder, streams.AD_CLICKS_ONCE_SQL))
    assert progress[-1]["numRowsTotal"] < 100 < sum(p["numRowsRemoved"] for p in progress)
