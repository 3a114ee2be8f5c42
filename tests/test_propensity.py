"""Purchase scores: every user has one, and they beat ranking users by their last action."""

from shoplens.plans import jobs
from shoplens.plans.inputs import clean
from shoplens.sources.tables import read_table
from tests.conftest import data_dir


def test_scores_beat_the_last_action(spark, tmp_path):
    scores = jobs.purchase_propensity(spark, data_dir("sf0.01"), str(tmp_path))
    log = clean(spark, data_dir("sf0.01"))
    want = {"backtest": log.where("event_date < '2017-12-03'"), "current": log}
    for run, rows in want.items():
        got = scores.where(f"run = '{run}' and score is not null").select("customer_id")
        assert got.count() == rows.select("customer_id").distinct().count() == got.distinct().count()
    report = read_table(spark, f"{tmp_path}/accuracy").first()
    assert report["accuracy"] > report["accuracy_of_last_action"] > 0.4, report
