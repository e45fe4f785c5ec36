"""Properties of the reports on small generated logs, checked against brute force."""

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickflow.operators import categories, funnel
from clickflow.schemas import VISIT_ACTION

ID_LISTS = st.lists(st.sampled_from(["1", "2", "3", "10"]), min_size=1, max_size=3).map(",".join)

ROW = st.tuples(
    st.sampled_from(["s1", "s2", "s3"]),                           # session
    st.sampled_from(["2026-03-01 00:00:01", "2026-03-01 00:00:59",
                     "2026-03-01 00:01:00", "2026-03-01 01:00:00"]),  # action time
    st.integers(1, 4),                                               # page
    st.sampled_from([-1, -1, 1, 2, 10]),                             # click category
    st.one_of(st.just("null"), ID_LISTS),                            # order categories
    st.one_of(st.just("null"), ID_LISTS),                            # pay categories
)

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    data = [("2026-03-01", 1, s, p, t, "null", c, c, o, "null", y, "null", 1)
            for s, t, p, c, o, y in rows]
    return spark.createDataFrame(data, VISIT_ACTION)


def _brute_counts(rows):
    counts = defaultdict(lambda: [0, 0, 0])
    for _, _, _, click, orders, pays in rows:
        if click != -1:
            counts[str(click)][0] += 1
        elif orders != "null":
            for c in orders.split(","):
                counts[c][1] += 1
        elif pays != "null":
            for c in pays.split(","):
                counts[c][2] += 1
    return {k: tuple(v) for k, v in counts.items()}


def _brute_hops(rows):
    by_session = defaultdict(list)
    for s, t, p, *_ in rows:
        by_session[s].append((t, p))
    hops, visits = Counter(), Counter(p for _, _, p, *_ in rows)
    for items in by_session.values():
        items.sort()
        for (_, a), (_, b) in zip(items, items[1:]):
            hops[(a, b)] += 1
    return {k: (n, visits[k[0]]) for k, n in hops.items()}


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=25))
def test_category_counts_match_brute_force(spark, rows):
    got = {r.category_id: (r.click_count, r.order_count, r.pay_count)
           for r in categories.category_action_counts(_frame(spark, rows)).collect()}
    assert got == _brute_counts(rows)


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=25))
def test_transitions_match_brute_force(spark, rows):
    df = _frame(spark, rows)
    got = {(r.from_page, r.to_page): (r.hops, r.visits)
           for r in funnel.page_transition_rates(df).collect()}
    assert got == _brute_hops(rows)
    per_page = defaultdict(float)
    for (a, _), (h, v) in got.items():
        per_page[a] += h / v
    assert all(total <= 1 + 1e-9 for total in per_page.values())
    steps = {(r.from_page, r.to_page) for r in funnel.page_funnel_conversion(df, (1, 2, 3, 4)).collect()}
    assert steps <= set(got) and steps <= {(1, 2), (2, 3), (3, 4)}


@SETTINGS
@given(st.lists(ROW.filter(lambda r: (r[3] != -1) + (r[4] != "null") + (r[5] != "null") <= 1),
                min_size=1, max_size=25))
def test_rules_agree_when_rows_hold_one_action(spark, rows):
    df = _frame(spark, rows)
    pre = sorted(tuple(r) for r in categories.category_action_counts(df).collect())
    ind = sorted(tuple(r) for r in categories.category_action_counts(df, "independent").collect())
    assert pre == ind
