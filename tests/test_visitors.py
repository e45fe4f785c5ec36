import random

import pytest

from clickflow.operators import ads, traffic
from clickflow.plans import shop, streams
from clickflow.schemas import CITY_INFO, VISIT_ACTION
from clickflow.sources.tables import read_table
from tests.helpers import assert_same_rows, data_dir, duck_rows

MINUTE = 60_000


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_streamed_visits_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(streams.ad_user_visits(spark, folder), duck_rows(folder, streams.AD_USER_VISITS_SQL))


def _visits(spark, batches):
    """(userid, first minute, last minute, clicks) after the clicks of ``batches`` came in this order."""
    slots = None
    for batch in batches:
        new = ads.click_slots(spark.createDataFrame(batch, "userid string, ts_ms long"))
        slots = new if slots is None else slots.union(new)
    rows = ads.user_visits(slots).selectExpr("userid", "unix_millis(first_click) a", "unix_millis(last_click) b", "clicks").collect()
    return sorted((r.userid, r.a / MINUTE, r.b / MINUTE, r.clicks) for r in rows)


def test_a_late_click_joins_two_visits(spark):
    # Made-up clicks: exactly 30 idle minutes end a visit, one millisecond less does not.
    first = [("u", 0), ("u", 50 * MINUTE), ("v", 10 * MINUTE), ("v", 40 * MINUTE), ("w", 10 * MINUTE), ("w", 40 * MINUTE - 1)]
    rest = [("v", 10, 10, 1), ("v", 40, 40, 1), ("w", 10, 40 - 1 / MINUTE, 2)]
    assert _visits(spark, [first]) == [("u", 0, 0, 1), ("u", 50, 50, 1), *rest]
    assert _visits(spark, [first, [("u", 25 * MINUTE), ("u", 25 * MINUTE)]]) == [("u", 0, 50, 4), *rest]


def test_visits_do_not_depend_on_batches(spark):
    rng = random.Random(4)
    clicks = [(rng.choice("abc"), rng.randrange(3000) * MINUTE) for _ in range(300)]
    expected = []
    for user in "abc":
        visits = []
        for t in sorted(t for u, t in clicks if u == user):
            if visits and t - visits[-1][-1] < 30 * MINUTE:
                visits[-1].append(t)
            else:
                visits.append([t])
        expected += [(user, v[0] / MINUTE, v[-1] / MINUTE, len(v)) for v in visits]
    assert _visits(spark, [clicks]) == _visits(spark, [clicks[:100], clicks[100:101], clicks[101:]]) == expected


def assert_close(got, exact):
    got, exact = ({tuple(r)[:2]: tuple(r)[2:] for r in rows} for rows in (got, exact))
    assert got.keys() == exact.keys()
    pairs = [pair for key in got for pair in zip(got[key], exact[key])]
    assert all(abs(a - b) <= max(2, 0.1 * b) for a, b in pairs)
    assert sum(abs(a - b) <= 0.05 * b for a, b in pairs) >= 0.95 * len(pairs)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rolling_visitors_are_close_to_exact_counts(spark, scale):
    folder = data_dir(scale)
    assert_close(shop.rolling_visitors(spark, folder).collect(), duck_rows(folder, shop.ROLLING_VISITORS_SQL))


def test_days_added_later_and_twice_give_the_same_counts(spark):
    folder = data_dir("sf0.001")
    actions, cities = (read_table(spark, folder, name) for name in ("visit_actions", "city_info"))
    whole = traffic.daily_visitors(actions, cities)
    early, late = (traffic.daily_visitors(actions.where(f"page_id % 3 {test} 0"), cities) for test in ("=", "!="))
    assert_same_rows(traffic.rolling_visitors(late.union(early).union(late)), traffic.rolling_visitors(whole).collect())


def test_rolling_visitors_odd_rows(spark):
    row = lambda time, user, city: (time[:10], user, "s", 1, time, None, -1, -1, "null", "null", "null", "null", city)
    rows = [row("2026-03-01 10:00:00", 1, 1), row("2026-03-01 10:00:00", 1, 1), row("2026-03-08 00:00:00", 2, 1),
            row("2026-03-28 00:00:00", 3, 1), row("2026-03-29 00:00:00", 3, 1), row("2026-03-01 10:00:00", 5, 9), row("2026-02-30 10:00:00", 6, 1)]
    cities = spark.createDataFrame([(1, "x", "North")], CITY_INFO)
    got = traffic.rolling_visitors(traffic.daily_visitors(spark.createDataFrame(rows, VISIT_ACTION), cities))
    assert_same_rows(got, [("2026-03-01", "North", 1, 1), ("2026-03-08", "North", 1, 2), ("2026-03-28", "North", 1, 3),
                           ("2026-03-29", "North", 1, 2), ("2026-03-01", None, 1, 1)])
    assert traffic.rolling_visitors(traffic.daily_visitors(spark.createDataFrame([], VISIT_ACTION), cities)).count() == 0
