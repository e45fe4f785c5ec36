import pytest

from clickflow.operators import categories as ops
from clickflow.plans import categories as plans
from clickflow.schemas import VISIT_ACTION
from tests.helpers import assert_same_rows, data_dir, duck_rows

CASES = [
    (plans.hot_categories, plans.HOT_CATEGORIES_SQL, True),
    (plans.hot_categories_independent, plans.HOT_CATEGORIES_INDEPENDENT_SQL, True),
    (plans.hot_categories_complete, plans.HOT_CATEGORIES_COMPLETE_SQL, True),
    (plans.category_action_counts, plans.CATEGORY_ACTION_COUNTS_SQL, False),
    (plans.classify_actions, plans.CLASSIFY_ACTIONS_SQL, False),
    (plans.explode_category_ids, plans.EXPLODE_CATEGORY_IDS_SQL, False),
    (plans.category_session_click_counts, plans.CATEGORY_SESSION_CLICK_COUNTS_SQL, False),
    (plans.category_top_sessions, plans.CATEGORY_TOP_SESSIONS_SQL, False),
    (plans.top_category_filter_audit, plans.TOP_CATEGORY_FILTER_AUDIT_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql, ordered):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck_rows(folder, sql), ordered=ordered)


def _row(session="s1", time="2026-03-01 00:00:00", page=1, click=-1, orders="null", pays="null"):
    return ("2026-03-01", 7, session, page, time, "null", click, click, orders, "null", pays,
            "null", 1)


def test_precedence_and_independent_differ(spark):
    # One row carries a click, an order and a payment at once.
    df = spark.createDataFrame([_row(click=1, orders="1,2", pays="1")], VISIT_ACTION)
    pre = {r.category_id: tuple(r)[1:4] for r in ops.category_action_counts(df).collect()}
    ind = {r.category_id: tuple(r)[1:4]
           for r in ops.category_action_counts(df, "independent").collect()}
    assert pre == {"1": (1, 0, 0)}
    assert ind == {"1": (1, 1, 1), "2": (0, 1, 0)}
    complete = ops.hot_categories(df, mode="independent", complete=True).collect()
    assert [(r.category_id, r.rank) for r in complete] == [("1", 1)]


def test_repeated_list_ids_count_each_time_and_text_order(spark):
    df = spark.createDataFrame(
        [_row(orders="4,4"), _row(click=2), _row(click=10)], VISIT_ACTION)
    counts = {r.category_id: r.order_count for r in ops.category_action_counts(df).collect()}
    assert counts["4"] == 2
    ranked = [r.category_id for r in ops.hot_categories(df).collect()]
    assert ranked == ["10", "2", "4"]


def test_explode_positions(spark):
    df = spark.createDataFrame([_row(click=3, orders="5,6,5", pays="9")], VISIT_ACTION)
    rows = sorted((r.kind, r.category_id, r.position)
                  for r in ops.explode_category_ids(df).collect())
    assert rows == [("order", "5", 1), ("order", "5", 3), ("order", "6", 2), ("pay", "9", 1)]


def test_top_sessions_plan_has_no_python_or_cartesian(spark):
    df = plans.category_top_sessions(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Python" not in plan and "Cartesian" not in plan
