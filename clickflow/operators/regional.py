"""Regional product reports: clicks joined to products and cities, ranked within each area.

Click rows are visit rows with ``click_product_id > -1`` (product 0 is a real product).
Clicks without a matching product or city drop out.  Products are grouped by *name*, exactly
as stored, so products sharing a name merge; a NULL area or name is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OTHER_LABEL = "其他"  # label of the remainder in city remarks ("other")


def enrich_clicks(actions: DataFrame, products: DataFrame, cities: DataFrame) -> DataFrame:
    """Every click with a known product and city, with product name, city name and area.

    The lookups are joined as plain equi-joins; Catalyst broadcasts them when their
    measured size is below the broadcast threshold, and adaptive execution re-checks the
    choice at run time, so a lookup that grows is shuffled instead of broadcast.
    """
    clicks = (actions.where(F.col("click_product_id") > -1)
              .select("session_id", "action_time", "click_product_id", "city_id"))
    prod = products.select(F.col("product_id").alias("_pid"), "product_name")
    city = cities.select(F.col("city_id").alias("_cid"), "city_name", "area")
    return (clicks
            .join(prod, F.col("click_product_id") == F.col("_pid"))
            .join(city, F.col("city_id") == F.col("_cid"))
            .select("session_id", "action_time", "click_product_id", "city_id",
                    "product_name", "city_name", "area"))


def area_product_city_counts(enriched: DataFrame) -> DataFrame:
    """Clicks per (area, product_name, city_name)."""
    return (enriched.groupBy("area", "product_name", "city_name")
            .agg(F.count(F.lit(1)).alias("click_count")))


def _rank_in_area() -> Column:
    return F.rank().over(Window.partitionBy("area").orderBy(F.col("click_count").desc()))


def area_product_click_ranks(enriched: DataFrame) -> DataFrame:
    """Clicks per (area, product_name) with the gap-leaving rank within the area."""
    counts = enriched.groupBy("area", "product_name").agg(F.count(F.lit(1)).alias("click_count"))
    return counts.withColumn("rank", _rank_in_area().cast("int"))


def area_top_products(enriched: DataFrame, n: int = 3) -> DataFrame:
    """Product names with rank <= ``n`` in each area; ties are kept, so an area may exceed n.

    The rank filter lets Spark trim each area to its leading groups before the shuffle.
    """
    return area_product_click_ranks(enriched).where(F.col("rank") <= n)


def city_remark(cities: str, total: str, style: str = "share",
                other_label: str = OTHER_LABEL) -> Column:
    """Text summary of the two leading cities of a group and the rest.

    ``cities`` names an array column of structs with city_name and click_count, ordered by clicks
    descending, then name ascending; ``total`` names the group's click total.  Each of the
    first two cities gives its name, a blank, its value and ``,``; with more than two cities
    the remainder is appended as ``other_label`` plus its value, without a trailing comma.

    * ``style="share"``: values are integer percentages ``count * 100 div total`` followed
      by ``%``, and the remainder is 100 minus the two shares ('A 50%,B 33%,其他17%').
    * ``style="count"``: values are raw click counts and the remainder is the clicks of all
      other cities ('A 3,B 2,其他1').

    Written as one SQL expression so that integer division stays exact (``div``).
    """
    if style == "share":
        value, suffix = f"c.click_count * 100 div {total}", "%"
        rest = f"100 - aggregate(slice({cities}, 1, 2), 0L, (acc, c) -> acc + {value})"
    elif style == "count":
        value, suffix = "c.click_count", ""
        rest = f"{total} - aggregate(slice({cities}, 1, 2), 0L, (acc, c) -> acc + c.click_count)"
    else:
        raise ValueError(f"unknown remark style {style!r}; use 'share' or 'count'")
    label = other_label.replace("'", "\\'")
    return F.expr(
        f"concat(array_join(transform(slice({cities}, 1, 2), "
        f"c -> concat(c.city_name, ' ', CAST({value} AS STRING), '{suffix},')), ''), "
        f"CASE WHEN size({cities}) > 2 THEN concat('{label}', CAST({rest} AS STRING), '{suffix}') "
        f"ELSE '' END)")


def area_product_city_summary(enriched: DataFrame) -> DataFrame:
    """Per (area, product_name): click_count and the cities ordered for the remarks.

    Counting by city first keeps the per-group list to one entry per distinct city.
    """
    per_city = area_product_city_counts(enriched)
    # Sorting structs of (-clicks, name) orders cities by clicks descending, then name.
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("click_count")).alias("neg"),
                                                   "city_name", "click_count")))
    return (per_city.groupBy("area", "product_name")
            .agg(F.sum("click_count").alias("click_count"), ordered.alias("_cities")))


def area_product_city_share_remark(enriched: DataFrame, other_label: str = OTHER_LABEL) -> DataFrame:
    """City-share remark for every (area, product_name), not only the leaders."""
    s = area_product_city_summary(enriched)
    return s.select("area", "product_name", "click_count",
                    city_remark("_cities", "click_count", "share", other_label)
                    .alias("city_remark"))


def area_top_products_remark(enriched: DataFrame, n: int = 3, style: str = "share",
                             other_label: str = OTHER_LABEL) -> DataFrame:
    """Top-``n`` product names per area (ties kept) with a city remark in ``style``."""
    s = area_product_city_summary(enriched).withColumn("rank", _rank_in_area().cast("int"))
    return (s.where(F.col("rank") <= n)
            .select("area", "product_name", "click_count", "rank",
                    city_remark("_cities", "click_count", style, other_label)
                    .alias("city_remark")))
