"""Laws that tie the jobs together, checked on the stored tables."""

import pytest
from pyspark.sql import functions as F

from clickflow.plans import categories, funnel, regional
from clickflow.sources.tables import read_table
from tests.helpers import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_audit_counts_match_hot_clicks(spark, scale):
    folder = data_dir(scale)
    audit = categories.top_category_filter_audit(spark, folder).first()
    hot = categories.hot_categories(spark, folder).agg(F.sum("click_count")).first()[0]
    assert audit.rows_before == read_table(spark, folder, "visit_actions").count()
    assert audit.rows_after == hot


@pytest.mark.parametrize("scale", SCALES)
def test_counts_rank_to_the_hot_list(spark, scale):
    folder = data_dir(scale)
    ranked = (categories.category_action_counts(spark, folder)
              .orderBy(F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), "category_id")
              .limit(10).collect())
    hot = categories.hot_categories(spark, folder).collect()
    assert [tuple(r) for r in ranked] == [tuple(r)[:4] for r in hot]


@pytest.mark.parametrize("scale", SCALES)
def test_paths_and_visits_cover_every_row(spark, scale):
    folder = data_dir(scale)
    rows = read_table(spark, folder, "visit_actions").count()
    assert funnel.session_page_paths(spark, folder).agg(F.sum("action_count")).first()[0] == rows
    assert funnel.page_visit_counts(spark, folder).agg(F.sum("visits")).first()[0] == rows
    hops = funnel.session_page_hops(spark, folder)
    assert hops.count() == rows
    assert hops.where("next_page_id IS NULL").count() == \
        read_table(spark, folder, "visit_actions").select("session_id").distinct().count()


@pytest.mark.parametrize("scale", SCALES)
def test_city_counts_sum_to_product_counts(spark, scale):
    folder = data_dir(scale)
    by_city = (regional.area_product_city_counts(spark, folder)
               .groupBy("area", "product_name").agg(F.sum("click_count").alias("n")))
    ranks = regional.area_product_click_ranks(spark, folder)
    joined = ranks.join(by_city, ranks.area.eqNullSafe(by_city.area)
                        & ranks.product_name.eqNullSafe(by_city.product_name))
    assert joined.count() == ranks.count()
    assert joined.where(F.col("click_count") != F.col("n")).count() == 0
