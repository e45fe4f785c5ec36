import pytest

from clickflow.operators import funnel, regional
from clickflow.plans import funnel as fplans
from clickflow.plans import regional as rplans
from clickflow.schemas import CITY_INFO, PRODUCT_INFO, VISIT_ACTION
from tests.helpers import assert_same_rows, data_dir, duck_rows

CASES = [
    (fplans.session_page_hops, fplans.SESSION_PAGE_HOPS_SQL),
    (fplans.session_page_paths, fplans.SESSION_PAGE_PATHS_SQL),
    (fplans.page_visit_counts, fplans.PAGE_VISIT_COUNTS_SQL),
    (fplans.page_transition_rates, fplans.PAGE_TRANSITION_RATES_SQL),
    (fplans.page_funnel_conversion, fplans.PAGE_FUNNEL_CONVERSION_SQL),
    (rplans.enrich_clicks, rplans.ENRICH_CLICKS_SQL),
    (rplans.area_product_city_counts, rplans.AREA_PRODUCT_CITY_COUNTS_SQL),
    (rplans.area_product_click_ranks, rplans.AREA_PRODUCT_CLICK_RANKS_SQL),
    (rplans.area_top_products, rplans.AREA_TOP_PRODUCTS_SQL),
    (rplans.area_product_city_share_remark, rplans.AREA_PRODUCT_CITY_SHARE_REMARK_SQL),
    (rplans.area_top_products_remark, rplans.AREA_TOP_PRODUCTS_REMARK_SQL),
    (rplans.area_top_products_count_remark, rplans.AREA_TOP_PRODUCTS_COUNT_REMARK_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck_rows(folder, sql))


def _visit(session, time, page):
    return ("2026-03-01", 1, session, page, time, "null", -1, -1, "null", "null", "null", "null", 1)


def test_funnel_hops_come_from_unfiltered_pages(spark):
    rows = [_visit("a", "2026-03-01 00:00:01", 1), _visit("a", "2026-03-01 00:00:02", 2),
            _visit("a", "2026-03-01 00:00:03", 3),
            _visit("b", "2026-03-01 00:00:01", 1), _visit("b", "2026-03-01 00:00:02", 9),
            _visit("b", "2026-03-01 00:00:03", 2),
            _visit("c", "2026-03-01 00:00:01", 1)]
    df = spark.createDataFrame(rows, VISIT_ACTION)
    funnel_rows = {(r.from_page, r.to_page): (r.hops, r.visits)
                   for r in funnel.page_funnel_conversion(df).collect()}
    assert funnel_rows == {(1, 2): (1, 3), (2, 3): (1, 2)}
    rates = {(r.from_page, r.to_page): r.rate for r in funnel.page_transition_rates(df).collect()}
    assert rates[(1, 9)] == pytest.approx(1 / 3) and rates[(9, 2)] == 1.0


def test_hops_cross_bucket_boundaries(spark):
    # A session spanning several minutes and hours: buckets must stitch in order.
    times = ["2026-03-01 00:00:59", "2026-03-01 00:01:00", "2026-03-01 00:01:00",
             "2026-03-01 01:00:00", "2026-03-02 00:00:00"]
    pages = [5, 7, 6, 5, 5]
    df = spark.createDataFrame([_visit("s", t, p) for t, p in zip(times, pages)], VISIT_ACTION)
    got = sorted((r.action_time, r.page_id, r.next_page_id)
                 for r in funnel.session_page_hops(df).collect())
    assert got == [("2026-03-01 00:00:59", 5, 6), ("2026-03-01 00:01:00", 6, 7),
                   ("2026-03-01 00:01:00", 7, 5), ("2026-03-01 01:00:00", 5, 5),
                   ("2026-03-02 00:00:00", 5, None)]
    paths = funnel.session_page_paths(df).collect()
    assert paths[0].pages == [5, 6, 7, 5, 5] and paths[0].action_count == 5


def test_result_does_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.001")
    from clickflow.sources.tables import read_table
    df = read_table(spark, folder, "visit_actions")
    a = sorted(funnel.page_transition_rates(df).collect())
    b = sorted(funnel.page_transition_rates(df.repartition(7, "page_id")).collect())
    assert a == b


def _remark_case(spark, city_counts, style):
    products = spark.createDataFrame([(1, "P", "x")], PRODUCT_INFO)
    cities = spark.createDataFrame([(i, name, "R") for i, (name, _) in enumerate(city_counts)],
                                   CITY_INFO)
    rows = []
    for i, (_, n) in enumerate(city_counts):
        rows += [("2026-03-01", 1, "s", 1, "t", "null", 3, 1, "null", "null", "null", "null", i)] * n
    enriched = regional.enrich_clicks(spark.createDataFrame(rows, VISIT_ACTION), products, cities)
    return regional.area_top_products_remark(enriched, style=style).collect()[0].city_remark


@pytest.mark.parametrize("counts,style,expected", [
    ([("A", 3), ("B", 2), ("C", 1)], "share", "A 50%,B 33%,其他17%"),
    ([("A", 2), ("B", 1)], "share", "A 66%,B 33%,"),
    ([("A", 4)], "share", "A 100%,"),
    ([("A", 3), ("B", 2), ("C", 1)], "count", "A 3,B 2,其他1"),
    ([("B", 2), ("A", 2), ("C", 1), ("D", 1)], "count", "A 2,B 2,其他2"),
])
def test_city_remarks(spark, counts, style, expected):
    assert _remark_case(spark, counts, style) == expected


def test_ranks_keep_ties(spark):
    products = spark.createDataFrame([(i, f"p{i}", "x") for i in range(5)], PRODUCT_INFO)
    cities = spark.createDataFrame([(0, "c", "R")], CITY_INFO)
    rows = []
    for pid, n in enumerate([5, 4, 3, 3, 2]):
        rows += [("d", 1, "s", 1, "t", "null", 1, pid, "null", "null", "null", "null", 0)] * n
    rows.append(("d", 1, "s", 1, "t", "null", 1, 0, "null", "null", "null", "null", 99))
    enriched = regional.enrich_clicks(spark.createDataFrame(rows, VISIT_ACTION), products, cities)
    ranks = sorted(r.rank for r in regional.area_top_products(enriched).collect())
    assert ranks == [1, 2, 3, 3]
