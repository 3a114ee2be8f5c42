"""A 17-row log built by hand: window bounds, NULLs, copies, hour edges, medians, ties."""

import datetime as dt

import pytest

from shoplens.operators import cleaning, products, value
from shoplens.schema import RAW_LOG_SCHEMA

# Made-up rows for the test (customer, item, category, behavior, epoch second).
ROWS = [
    (1, 101, 10, "pv", 1511539200),
    (1, 101, 10, "cart", 1511542799),
    (1, 101, 10, "buy", 1511542800),
    (1, 101, 10, "buy", 1512219600),
    (1, 102, 10, "buy", 1512302401),
    (2, 101, 10, "pv", 1511661600),
    (2, 201, 20, "fav", 1511661900),
    (2, 201, 20, "buy", 1511662200),
    (2, 102, 10, "pv", 1512221400),
    (3, 101, 10, "pv", 1512316799),
    (3, 201, 20, "pv", 1512316800),
    (4, 301, 30, "buy", 1512018000),
    (4, 301, 30, "buy", 1512018000),
    (5, 101, 10, "pv", 1511539199),
    (5, 101, 10, "pv", 1512316801),
    (None, 101, 10, "buy", 1511755200),
    (6, 101, 10, "share", 1511755200),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, RAW_LOG_SCHEMA)


@pytest.fixture(scope="module")
def log(raw):
    return cleaning.clean_log(raw).cache()


def test_cleaning(raw, log):
    dups = cleaning.find_duplicates(raw).collect()
    assert [(r["customer_id"], r["copies"]) for r in dups] == [(4, 2)]
    assert tuple(cleaning.non_null_counts(raw).first()) == (16, 17, 17, 17, 17)
    assert log.count() == 12
    out = cleaning.out_of_window(raw).collect()
    assert sorted(r["tsp"] for r in out) == [1511539199, 1512316801]
    audit = {r["reason"]: r["rows"] for r in cleaning.clean_log_audit(raw).collect()}
    assert audit == {"null_column": 1, "bad_behavior": 1, "duplicate": 1, "out_of_window": 2, "kept": 12}
    bounds = cleaning.time_bounds(log).first()
    assert bounds["min_ts"] == dt.datetime(2017, 11, 25) and bounds["max_ts"] == dt.datetime(2017, 12, 4)
    first = log.where("tsp = 1511542799").first()
    assert (first["event_time"], first["event_hour"]) == ("00:59:59", 0)


def test_cleaning_twice_changes_nothing(log):
    again = cleaning.clean_log(log.select("customer_id", "goods_id", "category", "behavior", "tsp"))
    assert sorted(again.collect()) == sorted(log.collect())


def test_goods_and_categories(log):
    g = products.buy_counts(log, "goods_id")
    assert sorted(tuple(r) for r in products.buy_histogram(g, "goods").collect()) == [(1, 3), (2, 1)]
    assert products.repurchase_rate(g).first()["repurchase_rate"] == 0.25
    c = products.buy_counts(log, "category")
    assert sorted(tuple(r) for r in products.buy_histogram(c, "categories").collect()) == [(1, 2), (3, 1)]
    assert products.repurchase_rate(c).first()["repurchase_rate"] == pytest.approx(1 / 3)
    top = products.top_goods(log, "pv", 2).collect()
    assert [(r["goods_id"], r["events"], r["rank"]) for r in top] == [(101, 3, 1), (102, 1, 2)]


def test_value(log):
    rf = value.recency_frequency(log)
    got = {r["customer_id"]: (r["recency_hours"], r["frequency"]) for r in rf.collect()}
    assert got == {1: (3, 5), 2: (26, 4), 3: (0, 2), 4: (83, 1)}
    assert value.recency_median(rf).first()[0] == 14.5
    assert value.frequency_median(rf).first()[0] == 3.0
    segs = {r["customer_id"]: r["segment"] for r in value.customer_segments(rf).collect()}
    assert segs == {1: "key_value", 2: "key_retain", 3: "general_develop", 4: "general_winback"}
    goods = {r["goods_id"]: r["buy_times"] for r in value.segment_goods(log, value.customer_segments(rf)).collect()}
    assert goods == {101: 2, 102: 1}
    cats = {r["category"]: r["buy_times"] for r in value.segment_categories(log, value.customer_segments(rf)).collect()}
    assert cats == {10: 3}
    buys = value.recency_frequency(log, behaviors=["buy"])
    assert {r["customer_id"]: (r["recency_hours"], r["frequency"]) for r in buys.collect()} == {
        1: (3, 3),
        2: (181, 1),
        4: (83, 1),
    }
    assert {r["customer_id"]: r["segment"] for r in value.customer_segments(buys).collect()}[4] == "general_winback"
