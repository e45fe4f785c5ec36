"""Traffic, search and product jobs over the visit-action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import products, search, traffic
from clickflow.session import new_work_folder
from clickflow.sources.tables import read_table
from clickflow.streaming.state import BatchPartitionedTable

#: Recommendations are learned from the clicks before this time; later ones can judge them.
LEARNED_BEFORE = "2026-03-25 00:00:00"


def daily_traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Page views, visitors, sessions, orders and payments per day and area, with totals."""
    return traffic.daily_traffic_report(read_table(spark, folder, "visit_actions"), read_table(spark, folder, "city_info"))


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the users first seen on a day come back 1, 2, 3 and more days later."""
    return traffic.user_retention(read_table(spark, folder, "visit_actions"))


def search_term_report(spark: SparkSession, folder: str) -> DataFrame:
    """Searches, users and searches that lead to a click, per search term."""
    return traffic.search_term_report(read_table(spark, folder, "visit_actions"))


def product_purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """How many users clicked, then ordered, then paid for each product."""
    return products.product_purchase_funnel(read_table(spark, folder, "visit_actions"))


def products_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that share orders, with their lift over chance."""
    return products.products_ordered_together(read_table(spark, folder, "visit_actions"))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products that each user has not clicked yet and is likely to click next."""
    return products.product_recommendations(read_table(spark, folder, "visit_actions"), LEARNED_BEFORE, k=10)


def order_last_search(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with the last search before it in its session, to see which searches sell what."""
    return search.order_last_search(read_table(spark, folder, "visit_actions"))


def rolling_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors of each area in the last 7 and 28 days, for every day, from stored daily summaries."""
    days = BatchPartitionedTable(new_work_folder(spark, "daily-visitors"), ["dt", "area"], "load")
    days.write_batch(traffic.daily_visitors(read_table(spark, folder, "visit_actions"), read_table(spark, folder, "city_info")), 0)
    return traffic.rolling_visitors(days.read_rows(spark))


def search_term_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Probably misspelt search terms, each with the much more frequent term that was meant."""
    return search.search_term_corrections(read_table(spark, folder, "visit_actions"))


# --- Reference statements (DuckDB) -------------------------------------------------------

DAILY_TRAFFIC_REPORT_SQL = """
SELECT dt, area, grouping(dt) = 1 AS all_days, grouping(area) = 1 AS all_areas,
       count(*) AS page_views, count(DISTINCT user_id) AS visitors,
       count(DISTINCT session_id) AS sessions,
       count(*) FILTER (order_category_ids <> 'null') AS orders,
       count(*) FILTER (pay_category_ids <> 'null') AS payments
FROM (SELECT *, left(action_time, 10) AS dt FROM visit_actions LEFT JOIN city_info USING (city_id))
GROUP BY CUBE (dt, area)"""

USER_RETENTION_SQL = """
WITH days AS (
  SELECT DISTINCT user_id, try_cast(left(action_time, 10) AS DATE) AS day FROM visit_actions
  WHERE regexp_full_match(left(action_time, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id),
cohorts AS (SELECT first_day, count(*) AS cohort_users FROM firsts GROUP BY first_day)
SELECT first_day::VARCHAR AS first_day, (day - first_day)::INTEGER AS day_offset,
       count(*) AS active_users, cohort_users, count(*) / cohort_users AS retention
FROM days JOIN firsts USING (user_id) JOIN cohorts USING (first_day)
WHERE day IS NOT NULL GROUP BY first_day, day, cohort_users"""

PRODUCT_PURCHASE_FUNNEL_SQL = """
WITH clicks AS (SELECT DISTINCT user_id, click_product_id AS product_id, action_time AS t
                FROM visit_actions WHERE click_product_id > -1),
orders AS (SELECT DISTINCT user_id, unnest(string_split(order_product_ids, ',')) AS product, action_time AS t
           FROM visit_actions WHERE order_product_ids <> 'null'),
pays AS (SELECT DISTINCT user_id, unnest(string_split(pay_product_ids, ',')) AS product, action_time AS t
         FROM visit_actions WHERE pay_product_ids <> 'null'),
ordered AS (SELECT DISTINCT o.user_id, product_id, o.t FROM orders o JOIN clicks c
            ON o.user_id = c.user_id AND o.product = c.product_id::VARCHAR AND o.t >= c.t),
paid AS (SELECT DISTINCT p.user_id, product_id FROM pays p JOIN ordered o
         ON p.user_id = o.user_id AND p.product = o.product_id::VARCHAR AND p.t >= o.t)
SELECT product_id, c.n AS clicked_users, coalesce(o.n, 0) AS ordered_users, coalesce(p.n, 0) AS paid_users,
       coalesce(o.n, 0) / c.n AS order_rate, coalesce(p.n, 0) / o.n AS pay_rate
FROM (SELECT product_id, count(DISTINCT user_id) AS n FROM clicks GROUP BY 1) c
LEFT JOIN (SELECT product_id, count(DISTINCT user_id) AS n FROM ordered GROUP BY 1) o USING (product_id)
LEFT JOIN (SELECT product_id, count(DISTINCT user_id) AS n FROM paid GROUP BY 1) p USING (product_id)"""

PRODUCTS_ORDERED_TOGETHER_SQL = """
WITH orders AS (SELECT row_number() OVER () AS id, order_product_ids AS ids FROM visit_actions
                WHERE order_product_ids <> 'null'),
items AS (SELECT DISTINCT id, product FROM (SELECT id, unnest(string_split(ids, ',')) AS product FROM orders)
          WHERE product <> ''),
singles AS (SELECT product, count(*) AS n FROM items GROUP BY product),
pairs AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS n
          FROM items a JOIN items b ON a.id = b.id AND a.product < b.product GROUP BY ALL)
SELECT product_a, product_b, p.n AS orders_together, a.n AS orders_a, b.n AS orders_b,
       p.n::DOUBLE * (SELECT count(DISTINCT id) FROM items) / (a.n::DOUBLE * b.n) AS lift
FROM pairs p JOIN singles a ON a.product = product_a JOIN singles b ON b.product = product_b"""

ORDER_LAST_SEARCH_SQL = """
WITH searches AS (
  SELECT session_id, action_time AS search_time, max(search_keyword) AS search_keyword
  FROM visit_actions WHERE search_keyword <> 'null' GROUP BY ALL)
SELECT o.session_id, action_time AS order_time, order_product_ids, search_time, s.search_keyword
FROM (FROM visit_actions WHERE order_product_ids <> 'null') o
ASOF LEFT JOIN searches s ON o.session_id = s.session_id AND o.action_time >= s.search_time"""

#: Exact counts, of which the job gives estimates.
ROLLING_VISITORS_SQL = """
WITH seen AS (
  SELECT DISTINCT left(action_time, 10) AS dt, area, user_id
  FROM visit_actions LEFT JOIN city_info USING (city_id)
  WHERE regexp_full_match(left(action_time, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(left(action_time, 10) AS DATE) IS NOT NULL)
SELECT d.dt, d.area, count(DISTINCT user_id) FILTER (CAST(s.dt AS DATE) > CAST(d.dt AS DATE) - 7) AS visitors_7d,
       count(DISTINCT user_id) AS visitors_28d
FROM (SELECT DISTINCT dt, area FROM seen) d JOIN seen s
  ON s.area IS NOT DISTINCT FROM d.area AND CAST(s.dt AS DATE) BETWEEN CAST(d.dt AS DATE) - 27 AND CAST(d.dt AS DATE)
GROUP BY d.dt, d.area"""
