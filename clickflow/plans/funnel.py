"""Page-flow jobs over the visit-action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import funnel as ops
from clickflow.operators import sequences
from clickflow.sources.tables import read_table

FUNNEL_PATH = (1, 2, 3, 4, 5, 6, 7)


def _actions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "visit_actions")


def session_page_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Each visit row with the next page of its session."""
    return ops.session_page_hops(_actions(spark, folder))


def session_page_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's pages in time order."""
    return ops.session_page_paths(_actions(spark, folder))


def page_visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per page."""
    return ops.page_visit_counts(_actions(spark, folder))


def page_transition_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rates of every observed page-to-page hop."""
    return ops.page_transition_rates(_actions(spark, folder))


def page_funnel_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion of each step of the landing path 1..7."""
    return ops.page_funnel_conversion(_actions(spark, folder), FUNNEL_PATH)


def frequent_page_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of up to four pages that at least one session in a hundred contains."""
    return sequences.frequent_page_sequences(_actions(spark, folder))


# --- Reference statements (DuckDB) -------------------------------------------------------

SESSION_PAGE_HOPS_SQL = """
SELECT session_id, action_time, page_id,
       lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS next_page_id
FROM visit_actions"""

SESSION_PAGE_PATHS_SQL = """
SELECT session_id, list(page_id ORDER BY action_time, page_id) AS pages,
       count(*) AS action_count
FROM visit_actions GROUP BY session_id"""

PAGE_VISIT_COUNTS_SQL = "SELECT page_id, count(*) AS visits FROM visit_actions GROUP BY page_id"

PAGE_TRANSITION_RATES_SQL = f"""
WITH hops AS ({SESSION_PAGE_HOPS_SQL}),
pairs AS (
  SELECT page_id AS from_page, next_page_id AS to_page, count(*) AS hops
  FROM hops WHERE next_page_id IS NOT NULL GROUP BY 1, 2),
visits AS ({PAGE_VISIT_COUNTS_SQL})
SELECT from_page, to_page, hops, visits, hops / visits AS rate
FROM pairs JOIN visits ON from_page = page_id"""

PAGE_FUNNEL_CONVERSION_SQL = f"""
SELECT * FROM ({PAGE_TRANSITION_RATES_SQL})
WHERE (from_page, to_page) IN ((1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7))"""
