"""Published tables: reruns replace content and never add rows twice."""

import shutil
import tempfile

import pytest

from shoplens.operators.cleaning import out_of_window
from shoplens.plans import jobs
from shoplens.plans.inputs import clean
from shoplens.schema import Period
from shoplens.sources.log import read_log
from tests.compare import normalized
from tests.conftest import data_dir


def test_load_clean_log_rerun_replaces(spark):
    table = tempfile.mkdtemp(prefix="clean-") + "/log"
    d = data_dir("sf0.001")
    first = jobs.load_clean_log(spark, d, table)
    n = first.count()
    second = jobs.load_clean_log(spark, d, table)
    assert second.count() == n == clean(spark, d).count()
    assert normalized(jobs.read_clean_table(spark, table).collect()) == normalized(clean(spark, d).collect())
    audit = spark.read.parquet(f"{table}_audit")
    assert audit.select("version").distinct().count() == 2


def test_import_rerun_adds_nothing(spark):
    table = tempfile.mkdtemp(prefix="extract-") + "/t"
    d = data_dir("sf0.001")
    n1 = jobs.import_csv_extract(spark, d, table).count()
    n2 = jobs.import_csv_extract(spark, d, table).count()
    assert n1 == n2 > 0
    audit = jobs.csv_import_audit(spark, d).collect()
    assert sum(r["valid_lines"] for r in audit) == n1
    assert jobs.quarantined_lines(spark, table).count() == sum(r["rejected_lines"] for r in audit)


def test_grown_extract_files_add_their_new_lines(spark, tmp_path):
    path = str(tmp_path / "behavior_lines.parquet")
    # Made-up extract lines: two valid ones, then a rejected and another valid one.
    rows = [("a.csv", 1, "1,2,3,pv,1511539200"), ("a.csv", 2, "1,2,3,buy,1511539300"), ("a.csv", 3, "x"), ("a.csv", 4, "4,5,6,fav,1511539400")]
    grown = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    table = str(tmp_path / "imported")
    grown.where("line_no <= 2").write.parquet(path)
    assert jobs.import_csv_extract(spark, str(tmp_path), table).count() == 2
    grown.where("line_no > 2").write.mode("append").parquet(path)
    for _ in range(2):
        assert jobs.import_csv_extract(spark, str(tmp_path), table).count() == 3
        assert [r["line_no"] for r in jobs.quarantined_lines(spark, table).collect()] == [3]
        assert [tuple(r) for r in jobs.imported_files(spark, table).collect()] == [("a.csv", 3, 1)]


def test_csv_log_needs_five_fields(spark, tmp_path):
    (tmp_path / "log.csv").write_text("1,2,3,pv,1511539200\n1,2,3,pv,1511539200,6\n1,2,3\n")
    assert [tuple(r) for r in read_log(spark, str(tmp_path / "log.csv"), "csv").collect()] == [(1, 2, 3, "pv", 1511539200)]


def test_old_times_use_the_offset_of_the_period(spark):
    # Made-up row in the summer of 1989, when clocks in the zone were an hour ahead.
    raw = spark.createDataFrame([(1, 2, 3, "pv", 615000000)], "customer_id long, goods_id long, category long, behavior string, tsp long")
    assert str(out_of_window(raw).first()["event_ts"]) == "1989-06-28 09:20:00"


def test_publish_rfm_segments(spark):
    out = tempfile.mkdtemp(prefix="rfm-")
    d = data_dir("sf0.01")
    got = jobs.publish_rfm_segments(spark, d, out)
    again = jobs.publish_rfm_segments(spark, d, out)
    assert normalized(got.collect()) == normalized(again.collect())
    from shoplens.plans import reports

    want = reports.recency_frequency(spark, d).join(reports.customer_segments(spark, d), "customer_id")
    assert normalized(got.collect()) == normalized(want.select(*got.columns).collect())


def test_export_holds_every_report_with_its_header(spark, tmp_path):
    written = {r["report"]: r for r in jobs.export_report(spark, data_dir("sf0.001"), str(tmp_path)).collect()}
    assert set(written) == set(jobs._report_builders())
    medians = spark.read.option("header", True).csv(written["recency_median"]["path"])
    assert medians.columns == ["recency_median"] and medians.count() == written["recency_median"]["rows"] == 1


def test_reports_read_the_published_log_when_it_is_set(spark, tmp_path, monkeypatch):
    d, table = data_dir("sf0.001"), str(tmp_path / "log")
    want = normalized(clean(spark, d).collect())
    jobs.load_clean_log(spark, d, table)
    spark.conf.set("spark.shoplens.clean.log", table)
    try:
        shutil.copytree(d, tmp_path / "other")
        monkeypatch.setattr("shoplens.plans.inputs.clean_log", None)  # the raw log isn't cleaned again
        assert normalized(clean(spark, d).collect()) == want
        for folder, period in ((str(tmp_path / "other"), Period()), (d, Period(end="2017-12-05 00:00:00")), (d, Period(tz="UTC"))):
            with pytest.raises(ValueError, match="holds"):
                clean(spark, folder, period)
    finally:
        spark.conf.unset("spark.shoplens.clean.log")


def test_reports_share_the_tables_they_start_from(spark, monkeypatch):
    calls, plain = [], jobs.value.recency_frequency
    monkeypatch.setattr(jobs.value, "recency_frequency", lambda *args: calls.append(args) or plain(*args))
    log, builders = jobs.clean(spark, data_dir("sf0.001")), jobs._report_builders()
    for name in ("recency_median", "frequency_median", "segment_share", "segment_counts"):
        builders[name](log)
    assert len(calls) == 1
