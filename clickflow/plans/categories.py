"""Hot-category jobs over the visit-action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import categories as ops
from clickflow.sources.tables import read_table


def _actions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "visit_actions")


def hot_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten categories by clicks, orders, payments, one kind per row."""
    return ops.hot_categories(_actions(spark, folder), n=10, mode="precedence")


def hot_categories_independent(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten categories with clicks, orders and payments counted independently."""
    return ops.hot_categories(_actions(spark, folder), n=10, mode="independent")


def hot_categories_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten categories that were clicked, ordered and paid for (independent counts)."""
    return ops.hot_categories(_actions(spark, folder), n=10, mode="independent", complete=True)


def category_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-category counts under the precedence rule, for every category."""
    return ops.category_action_counts(_actions(spark, folder), mode="precedence")


def classify_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Each classified visit row with its kind and category ids."""
    return ops.classify_actions(_actions(spark, folder))


def explode_category_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Order and payment category lists expanded to one row per element."""
    return ops.explode_category_ids(_actions(spark, folder))


def category_session_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per category and session."""
    return ops.category_session_click_counts(_actions(spark, folder))


def category_top_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten sessions of each of the ten hottest categories."""
    return ops.category_top_sessions(_actions(spark, folder), n=10, k=10)


def top_category_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts before and after filtering to clicks on the ten hottest categories."""
    return ops.top_category_filter_audit(_actions(spark, folder), n=10)


# --- Reference statements (DuckDB) -------------------------------------------------------

_KIND = """CASE WHEN click_category_id <> -1 THEN 'click'
            WHEN order_category_ids <> 'null' THEN 'order'
            WHEN pay_category_ids <> 'null' THEN 'pay' END"""

_IDS = """CASE WHEN click_category_id <> -1 THEN [CAST(click_category_id AS VARCHAR)]
           WHEN order_category_ids <> 'null' THEN string_split(order_category_ids, ',')
           WHEN pay_category_ids <> 'null' THEN string_split(pay_category_ids, ',') END"""

_PRECEDENCE_COUNTS = f"""
pairs AS (
  SELECT kind, unnest(ids) AS category_id
  FROM (SELECT {_KIND} AS kind, {_IDS} AS ids FROM visit_actions) WHERE kind IS NOT NULL),
counts AS (
  SELECT category_id,
         count(*) FILTER (WHERE kind = 'click') AS click_count,
         count(*) FILTER (WHERE kind = 'order') AS order_count,
         count(*) FILTER (WHERE kind = 'pay') AS pay_count
  FROM pairs GROUP BY category_id)"""

_INDEPENDENT_COUNTS = """
pairs AS (
  SELECT 'click' AS kind, CAST(click_category_id AS VARCHAR) AS category_id
  FROM visit_actions WHERE click_category_id <> -1
  UNION ALL
  SELECT 'order', unnest(string_split(order_category_ids, ','))
  FROM visit_actions WHERE order_category_ids <> 'null'
  UNION ALL
  SELECT 'pay', unnest(string_split(pay_category_ids, ','))
  FROM visit_actions WHERE pay_category_ids <> 'null'),
counts AS (
  SELECT category_id,
         count(*) FILTER (WHERE kind = 'click') AS click_count,
         count(*) FILTER (WHERE kind = 'order') AS order_count,
         count(*) FILTER (WHERE kind = 'pay') AS pay_count
  FROM pairs GROUP BY category_id)"""

_TOP10 = """
SELECT category_id, click_count, order_count, pay_count,
       CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC,
                                        category_id) AS INTEGER) AS rank
FROM counts {where}
ORDER BY rank LIMIT 10"""

HOT_CATEGORIES_SQL = "WITH" + _PRECEDENCE_COUNTS + _TOP10.format(where="")

HOT_CATEGORIES_INDEPENDENT_SQL = "WITH" + _INDEPENDENT_COUNTS + _TOP10.format(where="")

HOT_CATEGORIES_COMPLETE_SQL = "WITH" + _INDEPENDENT_COUNTS + _TOP10.format(
    where="WHERE click_count > 0 AND order_count > 0 AND pay_count > 0")

CATEGORY_ACTION_COUNTS_SQL = "WITH" + _PRECEDENCE_COUNTS + "\nSELECT * FROM counts"

CLASSIFY_ACTIONS_SQL = f"""
SELECT session_id, action_time, page_id, kind, ids AS category_ids
FROM (SELECT session_id, action_time, page_id, {_KIND} AS kind, {_IDS} AS ids FROM visit_actions)
WHERE kind IS NOT NULL"""

EXPLODE_CATEGORY_IDS_SQL = """
SELECT session_id, action_time, 'order' AS kind,
       unnest(string_split(order_category_ids, ',')) AS category_id,
       CAST(generate_subscripts(string_split(order_category_ids, ','), 1) AS INTEGER) AS position
FROM visit_actions WHERE order_category_ids <> 'null'
UNION ALL
SELECT session_id, action_time, 'pay',
       unnest(string_split(pay_category_ids, ',')),
       CAST(generate_subscripts(string_split(pay_category_ids, ','), 1) AS INTEGER)
FROM visit_actions WHERE pay_category_ids <> 'null'"""

CATEGORY_SESSION_CLICK_COUNTS_SQL = """
SELECT click_category_id AS category_id, session_id, count(*) AS click_count
FROM visit_actions WHERE click_category_id <> -1
GROUP BY click_category_id, session_id"""

CATEGORY_TOP_SESSIONS_SQL = f"""
WITH {_PRECEDENCE_COUNTS.strip()},
hot AS (
  SELECT category_id FROM counts
  ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10),
s AS (
  SELECT CAST(click_category_id AS VARCHAR) AS category_id, session_id, count(*) AS click_count
  FROM visit_actions
  WHERE click_category_id <> -1 AND CAST(click_category_id AS VARCHAR) IN (SELECT category_id FROM hot)
  GROUP BY 1, 2),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category_id
                                    ORDER BY click_count DESC, session_id) AS INTEGER) AS rank
  FROM s)
SELECT category_id, session_id, click_count, rank FROM r WHERE rank <= 10"""

TOP_CATEGORY_FILTER_AUDIT_SQL = f"""
WITH {_PRECEDENCE_COUNTS.strip()},
hot AS (
  SELECT category_id FROM counts
  ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10)
SELECT count(*) AS rows_before,
       count(*) FILTER (WHERE click_category_id <> -1
                        AND CAST(click_category_id AS VARCHAR) IN (SELECT category_id FROM hot))
         AS rows_after
FROM visit_actions"""
