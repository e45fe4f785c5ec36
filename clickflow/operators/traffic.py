"""Who visits the shop, who comes back, and what visitors search for."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickflow.operators.visits import ABSENT_ID, ABSENT_TEXT

DAY = 10  # length of the 'yyyy-MM-dd' prefix of action_time


def daily_traffic_report(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Traffic per day and area, with totals per day, per area and overall.

    The log is first counted per (day, area, user, session); only these counts are expanded
    into the four kinds of totals.  Output: dt, area, all_days, all_areas (whether the row is a
    total over days or areas), page_views, visitors, sessions, orders, payments.
    """
    visits = (actions.join(cities.select("city_id", "area"), "city_id", "left")
              .groupBy(F.substring("action_time", 1, DAY).alias("dt"), "area", "user_id", "session_id")
              .agg(F.count(F.lit(1)).alias("page_views"),
                   F.count_if(F.col("order_category_ids") != ABSENT_TEXT).alias("orders"),
                   F.count_if(F.col("pay_category_ids") != ABSENT_TEXT).alias("payments")))
    return (visits.cube("dt", "area")
            .agg((F.grouping("dt") == 1).alias("all_days"), (F.grouping("area") == 1).alias("all_areas"),
                 F.sum("page_views").alias("page_views"), F.count_distinct("user_id").alias("visitors"),
                 F.count_distinct("session_id").alias("sessions"), F.sum("orders").alias("orders"),
                 F.sum("payments").alias("payments")))


def user_retention(actions: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many are active again each number of days later.

    Rows whose action_time does not start with a valid date are left out.  Output: first_day,
    day_offset, active_users, cohort_users (all users first seen that day), retention.
    """
    text = F.substring("action_time", 1, DAY)
    day = F.when(text.rlike(r"^\d{4}-\d\d-\d\d\z"), text.try_cast("date"))
    days = actions.select("user_id", day.alias("day")).where(F.col("day").isNotNull()).distinct()
    first_day = F.min("day").over(Window.partitionBy("user_id"))
    active = (days.withColumn("first_day", first_day)
              .groupBy("first_day", F.date_diff("day", "first_day").alias("day_offset"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # Everybody is active on their first day, so offset 0 holds the whole cohort.
    cohort = F.max(F.when(F.col("day_offset") == 0, F.col("active_users"))).over(Window.partitionBy("first_day"))
    return (active.withColumn("cohort_users", cohort)
            .select(F.col("first_day").cast("string").alias("first_day"), "day_offset", "active_users",
                    "cohort_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")))


def daily_visitors(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """A sketch of the visitors of each day and area: dt, area, visitors.

    Sketches of a few kilobytes stand for any number of users and can be merged in any order;
    counting a user again changes nothing.  So new days, late rows and repeated loads are all
    added by storing the sketches of the new rows beside the old ones.  Rows whose action_time does
    not start with a valid date are left out.
    """
    text = F.substring("action_time", 1, DAY)
    valid = text.rlike(r"^\d{4}-\d\d-\d\d\z") & text.try_cast("date").isNotNull()
    return (actions.where(valid).select(text.alias("dt"), "city_id", "user_id")
            .join(cities.select("city_id", "area"), "city_id", "left")
            .groupBy("dt", "area").agg(F.hll_sketch_agg("user_id").alias("visitors")))


def rolling_visitors(sketches: DataFrame) -> DataFrame:
    """Visitors of each area in the 7 and 28 days up to each day, from :func:`daily_visitors`.

    The counts are estimates with a standard error of 1.6 %.  A window holds one sketch per day of
    its area, so its size depends on the calendar and not on the traffic.  Output: dt, area,
    visitors_7d, visitors_28d.
    """
    days = (sketches.groupBy("dt", "area").agg(F.hll_union_agg("visitors").alias("visitors"))
            .withColumn("day", F.unix_date(F.col("dt").cast("date"))))
    last = Window.partitionBy("area").orderBy("day")
    return days.select("dt", "area", *(
        F.hll_sketch_estimate(F.hll_union_agg("visitors").over(last.rangeBetween(1 - n, 0))).alias(f"visitors_{n}d") for n in (7, 28)))


@F.pandas_udf(StringType())
def search_term(keyword: pd.Series) -> pd.Series:
    """The keyword without differences of case, width, accent composition and outer blanks."""
    return keyword.str.normalize("NFKC").str.lower().str.strip()


def search_term_report(actions: DataFrame) -> DataFrame:
    """Searches, searching users and searches followed by a click, per search term.

    A search is followed by a click if its session clicks at or after its time and before the
    session's next later search.  Times are text, compared as such.

    A session is reduced to one row per second before it is put in order, so a session with a
    large share of all rows costs no more than the seconds it lasts.  Keywords are unified
    after they are counted, since this is the only step outside Spark's own functions.
    """
    is_search = F.coalesce(F.col("search_keyword") != ABSENT_TEXT, F.lit(False))
    is_click = F.coalesce(F.col("click_category_id") != ABSENT_ID, F.lit(False))
    time = F.col("action_time")
    seconds = (actions.where(is_search | is_click).groupBy("session_id", "action_time")
               .agg(F.max(is_search).alias("searched"), F.max(is_click).alias("clicked")))
    latest_first = Window.partitionBy("session_id").orderBy(F.desc("action_time"))
    next_click = F.min(F.when(F.col("clicked"), time)).over(latest_first.rowsBetween(Window.unboundedPreceding, 0))
    next_search = F.min(F.when(F.col("searched"), time)).over(latest_first.rowsBetween(Window.unboundedPreceding, -1))
    followed = (seconds.select("session_id", "action_time", "searched", next_click.alias("click"), next_search.alias("search"))
                .where("searched")
                .select("session_id", "action_time",
                        (F.col("click").isNotNull() & (F.col("search").isNull() | (F.col("click") < F.col("search"))))
                        .alias("followed")))
    return (actions.where(is_search).select("session_id", "action_time", "search_keyword", "user_id")
            .join(followed, ["session_id", "action_time"])
            .groupBy("search_keyword", "user_id")
            .agg(F.count(F.lit(1)).alias("searches"), F.count_if("followed").alias("clicked_searches"))
            .groupBy(search_term("search_keyword").alias("term"))
            .agg(F.sum("searches").alias("searches"), F.count_distinct("user_id").alias("users"),
                 F.sum("clicked_searches").alias("clicked_searches")))
