import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickflow.operators import products, traffic
from clickflow.plans import shop as plans
from clickflow.schemas import VISIT_ACTION
from tests.helpers import assert_same_rows, data_dir, duck_rows

CASES = [
    (plans.daily_traffic_report, plans.DAILY_TRAFFIC_REPORT_SQL),
    (plans.user_retention, plans.USER_RETENTION_SQL),
    (plans.product_purchase_funnel, plans.PRODUCT_PURCHASE_FUNNEL_SQL),
    (plans.products_ordered_together, plans.PRODUCTS_ORDERED_TOGETHER_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck_rows(folder, sql))


def _row(user=7, session="s1", time="2026-03-01 00:00:00", search="null", click=-1, orders="null", pays="null"):
    return (time[:10], user, session, 1, time, search, click, click, orders, orders, pays, pays, 1)


def plain_search_terms(rows):
    """Per search: look through its whole session for the next search and for a click before it."""
    sessions = defaultdict(list)
    for user, session, time, search, click in rows:
        sessions[session].append((time, user, search, click))
    searches, users, clicked = Counter(), defaultdict(set), Counter()
    for actions in sessions.values():
        for time, user, search, _ in actions:
            if search in (None, "null"):
                continue
            term = unicodedata.normalize("NFKC", search).lower().strip()
            end = min((t for t, _, s, _ in actions if s not in (None, "null") and t > time), default="~")
            searches[term] += 1
            users[term].add(user)
            clicked[term] += any(c != -1 and time <= t < end for t, _, _, c in actions)
    return [(term, n, len(users[term]), clicked[term]) for term, n in searches.items()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_search_terms_equal_a_plain_search(spark, scale):
    rows = duck_rows(data_dir(scale), """SELECT user_id, session_id, action_time, search_keyword, click_category_id
        FROM visit_actions WHERE search_keyword <> 'null' OR click_category_id <> -1""")
    assert_same_rows(plans.search_term_report(spark, data_dir(scale)), plain_search_terms(rows))


def test_search_terms_unify_spelling_and_end_at_the_next_search(spark):
    at = "2026-03-01 00:00:0{}".format
    df = spark.createDataFrame([
        _row(time=at(1), search=" Café"), _row(time=at(2), search="CAFÉ"), _row(time=at(2), click=3),
        _row(time=at(3), search="ｔｅａ"), _row(session="s2", time=at(4), click=3), _row(search=None)], VISIT_ACTION)
    assert sorted(map(tuple, traffic.search_term_report(df).collect())) == [("café", 2, 1, 1), ("tea", 1, 1, 0)]


def test_retention_leaves_out_invalid_days(spark):
    df = spark.createDataFrame([_row(time=t) for t in ("2026-02-30 00:00:00", "2026-3-1", "", "2026-02-28 10:00:00",
                                                       "2026-03-01 09:00:00")], VISIT_ACTION)
    assert sorted(map(tuple, traffic.user_retention(df).collect())) == [
        ("2026-02-28", 0, 1, 1, 1.0), ("2026-02-28", 1, 1, 1, 1.0)]


def test_purchases_count_only_in_order(spark):
    at = "2026-03-01 00:00:0{}".format
    df = spark.createDataFrame([
        _row(1, time=at(1), orders="5"), _row(1, time=at(2), click=5), _row(1, time=at(3), pays="5"),
        _row(2, time=at(1), click=5, orders="5,5", pays="5"), _row(3, time=at(1), click=6), _row(3, orders="06")], VISIT_ACTION)
    assert sorted(map(tuple, products.product_purchase_funnel(df).collect())) == [
        (5, 2, 1, 1, 0.5, 1.0), (6, 1, 0, 0, 0.0, None)]


def test_recommendations_equal_scoring_every_product(spark):
    folder = data_dir("sf0.001")
    rows = duck_rows(folder, f"""SELECT DISTINCT user_id, click_product_id, click_category_id FROM visit_actions
        WHERE click_product_id > -1 AND action_time < '{plans.LEARNED_BEFORE}'""")
    category = {p: min(c for _, q, c in rows if q == p) for p in {p for _, p, _ in rows}}
    pairs = {(u, p) for u, p, _ in rows}
    users, share = Counter(p for _, p in pairs), Counter(category[p] for _, p in pairs)
    own = defaultdict(set)
    for u, p in pairs:
        own[u].add(p)
    expected = []
    for u, seen in own.items():
        taste = Counter(category[p] for p in seen)
        score = {p: n * (10 + taste[category[p]] * len(pairs) / share[category[p]]) / (10 + len(seen))
                 for p, n in users.items() if p not in seen}
        best = sorted((-round(s, 9), p) for p, s in score.items())[:10]
        expected += [(u, i + 1, -s) for i, (s, _) in enumerate(best)]
    got = plans.product_recommendations(spark, folder).collect()
    assert sorted((r.user_id, r.rank, round(r.score, 6)) for r in got) == sorted((u, i, round(s, 6)) for u, i, s in expected)
    assert len({(r.user_id, r.product_id) for r in got}) == len(got)
    assert not {(r.user_id, r.product_id) for r in got} & pairs


def test_recommendations_spread_over_tasks_with_the_clicks(spark, monkeypatch):
    """A few bytes per user become many candidates, so small clicks must not share one task."""
    monkeypatch.setattr(products, "CLICKED_IN_A_TASK", 10, raising=False)
    df = spark.createDataFrame([_row(user, click=click) for user in range(40) for click in (user, user + 1)], VISIT_ACTION)
    got = products.product_recommendations(df, "2026-03-02", k=3).withColumn("task", F.spark_partition_id()).collect()
    assert len(got) == 40 * 3 and len({r.task for r in got}) > 4


def test_recommendations_find_later_clicks(spark):
    """As many users click a recommended product later as with the most popular ones."""
    folder = data_dir("sf0.1")
    clicks = duck_rows(folder, "SELECT DISTINCT user_id, click_product_id, action_time FROM visit_actions WHERE click_product_id > -1")
    before, after = defaultdict(set), defaultdict(set)
    for user, product, time in clicks:
        (before if time < plans.LEARNED_BEFORE else after)[user].add(product)
    ranked = [p for p, _ in Counter(p for seen in before.values() for p in seen).most_common()]
    popular = {u: set([p for p in ranked if p not in seen][:10]) for u, seen in before.items()}
    offered = defaultdict(set)
    for r in plans.product_recommendations(spark, folder).collect():
        offered[r.user_id].add(r.product_id)
    judged = [u for u, seen in before.items() if (after[u] - seen) & set(ranked)]
    hits = lambda lists: sum(bool(lists[u] & after[u]) for u in judged)
    assert len(judged) > 100 and hits(offered) >= 0.9 * hits(popular)
