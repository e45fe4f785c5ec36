"""The batch report plans stay native and avoid Cartesian products."""

import pytest

from clickflow.plans import categories, funnel
from tests.helpers import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark):
    df = categories.category_session_click_counts(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<session_id:string,click_category_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(click_category_id), Not(EqualTo(click_category_id,-1))]" in plan


def test_hot_list_is_broadcast(spark):
    plan = _plan(categories.category_top_sessions(spark, data_dir("sf0.001")))
    assert "BroadcastExchange" in plan and "LeftSemi" in plan


def test_command_line_runs_a_job(spark, tmp_path, capsys):
    from clickflow.__main__ import JOBS, main
    assert main(["list"]) == 0 and "hot_categories" in capsys.readouterr().out
    out = str(tmp_path / "top")
    assert main(["run", "hot_categories", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
    assert all(callable(f) for f in JOBS.values())


def test_line_splits_are_evaluated_once(spark):
    from clickflow.sources import visit_log
    from clickflow.sources.tables import read_table
    lines = read_table(spark, data_dir("sf0.001"), "visit_log_lines")
    plan = _plan(visit_log.valid_visits(visit_log.parse_visit_log(lines)))
    assert "Generate" in plan
    # The split (two regexp_replace calls in one expression) appears once, not per field.
    assert plan.count("regexp_replace") <= 2


def test_page_hops_shuffle_the_log_once(spark):
    df = funnel.page_transition_rates(spark, data_dir("sf0.01"))
    df.collect()
    assert "ReusedExchange" in _plan(df)
