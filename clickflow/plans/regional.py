"""Regional product jobs: clicks joined to the product and city lookups of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import regional as ops
from clickflow.sources.catalog import register_warehouse, warehouse_table


def enriched_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks with product and city attributes, read from the warehouse catalog tables."""
    db = register_warehouse(spark, folder)
    return ops.enrich_clicks(warehouse_table(spark, db, "user_visit_action"),
                             warehouse_table(spark, db, "product_info"),
                             warehouse_table(spark, db, "city_info"))


def enrich_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Every click with a known product and city, with names and area."""
    return enriched_clicks(spark, folder)


def area_product_click_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Click counts and ranks of every product name in every area."""
    return ops.area_product_click_ranks(enriched_clicks(spark, folder))


def area_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The three most-clicked product names per area, ties kept."""
    return ops.area_top_products(enriched_clicks(spark, folder), n=3)


def area_product_city_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per area, product name and city."""
    return ops.area_product_city_counts(enriched_clicks(spark, folder))


def area_product_city_share_remark(spark: SparkSession, folder: str) -> DataFrame:
    """City-share remark for every area and product name."""
    return ops.area_product_city_share_remark(enriched_clicks(spark, folder))


def area_top_products_remark(spark: SparkSession, folder: str) -> DataFrame:
    """Area top-three products with the city-share remark."""
    return ops.area_top_products_remark(enriched_clicks(spark, folder), n=3, style="share")


def area_top_products_count_remark(spark: SparkSession, folder: str) -> DataFrame:
    """Area top-three products with the city click-count remark."""
    return ops.area_top_products_remark(enriched_clicks(spark, folder), n=3, style="count")


# --- Reference statements (DuckDB) -------------------------------------------------------

ENRICH_CLICKS_SQL = """
SELECT a.session_id, a.action_time, a.click_product_id, a.city_id,
       p.product_name, c.city_name, c.area
FROM visit_actions a
JOIN product_info p ON a.click_product_id = p.product_id
JOIN city_info c ON a.city_id = c.city_id
WHERE a.click_product_id > -1"""

AREA_PRODUCT_CITY_COUNTS_SQL = f"""
SELECT area, product_name, city_name, count(*) AS click_count
FROM ({ENRICH_CLICKS_SQL}) GROUP BY ALL"""

AREA_PRODUCT_CLICK_RANKS_SQL = f"""
SELECT area, product_name, count(*) AS click_count,
       CAST(rank() OVER (PARTITION BY area ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM ({ENRICH_CLICKS_SQL}) GROUP BY area, product_name"""

AREA_TOP_PRODUCTS_SQL = f"SELECT * FROM ({AREA_PRODUCT_CLICK_RANKS_SQL}) WHERE rank <= 3"

_CITY_LISTS = f"""
cities AS ({AREA_PRODUCT_CITY_COUNTS_SQL}),
groups AS (
  SELECT area, product_name, sum(click_count)::BIGINT AS click_count,
         list({{'city_name': city_name, 'click_count': click_count}}
              ORDER BY click_count DESC, city_name) AS cl
  FROM cities GROUP BY area, product_name),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS INTEGER) AS rank
  FROM groups)"""

_SHARE = "(x.click_count * 100 // r.click_count)"
_SHARE_REMARK = f"""
  array_to_string(list_transform(r.cl[1:2], lambda x: x.city_name || ' ' || {_SHARE} || '%,'), '')
  || CASE WHEN len(r.cl) > 2
          THEN '其他' || (100 - list_sum(list_transform(r.cl[1:2], lambda x: {_SHARE}))) || '%'
          ELSE '' END"""
_COUNT_REMARK = """
  array_to_string(list_transform(r.cl[1:2], lambda x: x.city_name || ' ' || x.click_count || ','), '')
  || CASE WHEN len(r.cl) > 2
          THEN '其他' || (r.click_count - list_sum(list_transform(r.cl[1:2], lambda x: x.click_count)))
          ELSE '' END"""

AREA_PRODUCT_CITY_SHARE_REMARK_SQL = f"""
WITH {_CITY_LISTS.strip()}
SELECT area, product_name, click_count, {_SHARE_REMARK.strip()} AS city_remark FROM ranked r"""

AREA_TOP_PRODUCTS_REMARK_SQL = f"""
WITH {_CITY_LISTS.strip()}
SELECT area, product_name, click_count, rank, {_SHARE_REMARK.strip()} AS city_remark
FROM ranked r WHERE rank <= 3"""

AREA_TOP_PRODUCTS_COUNT_REMARK_SQL = f"""
WITH {_CITY_LISTS.strip()}
SELECT area, product_name, click_count, rank, {_COUNT_REMARK.strip()} AS city_remark
FROM ranked r WHERE rank <= 3"""
