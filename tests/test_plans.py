"""Physical plans: built-in expressions only, filters reach the scan, no cartesian products."""

import re

import pytest

from shoplens.plans import jobs, reports
from tests.conftest import data_dir

JOBS = [
    reports.daily_activity,
    reports.bounce_rate,
    reports.customer_segments,
    reports.segment_goods,
    reports.top_viewed_goods,
    reports.growth_scorecard,
    jobs.user_sessions,
    jobs.goods_co_purchase,
    jobs.ordered_item_funnel,
    jobs.daily_retention_cohorts,
    jobs.item_recommendations,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_shape(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "GreaterThanOrEqual(tsp,1511539200)" in plan and "LessThanOrEqual(tsp,1512316800)" in plan


def test_top_k_is_not_a_global_sort(spark):
    plan = _plan(reports.top_viewed_goods(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job, scans", [(reports.segment_goods, 2), (reports.growth_scorecard, 3), (jobs.ordered_item_funnel, 1)], ids=lambda v: getattr(v, "__name__", v))
def test_log_is_scanned_few_times(spark, job, scans):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) <= scans


def test_audit_deals_rows_out_before_counting_copies(spark):
    reading = _plan(reports.clean_log_audit(spark, data_dir("sf0.001"))).split("Exchange hashpartitioning")[-1]
    assert "FileScan" in reading and "Aggregate" not in reading


@pytest.mark.parametrize("job", [jobs.ordered_item_funnel, reports.session_funnel], ids=lambda j: j.__name__)
def test_funnel_steps_share_one_sort(spark, job):
    sorts = re.findall(r"Sort \[.*", _plan(job(spark, data_dir("sf0.001"))))
    assert sum("goods_id" in sort for sort in sorts) == 1


def test_profile_never_multiplies_the_log(spark):
    assert "Expand" not in _plan(jobs.user_behavior_profile(spark, data_dir("sf0.001")))
