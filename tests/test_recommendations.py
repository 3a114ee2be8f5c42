"""Recommendations: complete lists of unbought items that foresee purchases better than bestsellers do."""

from pyspark.sql import functions as F

from shoplens.operators.products import top_goods
from shoplens.operators.recommend import item_recommendations
from shoplens.plans.inputs import clean
from tests.conftest import data_dir


def test_everyone_gets_unbought_items(spark):
    log = clean(spark, data_dir("sf0.001"))
    bought = {}
    for r in log.collect():
        bought.setdefault(r["customer_id"], set()).update([r["goods_id"]] if r["behavior"] == "buy" else [])
    items = log.select("goods_id").distinct().count()
    got = {}
    for r in item_recommendations(log).collect():
        got.setdefault(r["customer_id"], []).append((r["rank"], r["goods_id"]))
    assert set(got) == set(bought)
    for user, offers in got.items():
        goods = {g for _, g in offers}
        assert len(goods) == len(offers) == min(10, items - len(bought[user])) and not goods & bought[user]
        assert sorted(rank for rank, _ in offers) == list(range(1, len(offers) + 1))


def test_held_out_purchases_beat_bestsellers(spark):
    log = clean(spark, data_dir("sf0.1")).checkpoint()
    known, later = log.where("event_date < '2017-12-03'"), log.where("event_date >= '2017-12-03' and behavior = 'buy'")
    pair = ["customer_id", "goods_id"]
    users = known.select("customer_id").distinct()
    fresh = later.select(*pair).distinct().join(known.where("behavior = 'buy'"), pair, "left_anti").join(users, "customer_id", "left_semi")
    offered = fresh.join(item_recommendations(known), pair, "left_semi").count()
    popular = fresh.join(F.broadcast(top_goods(known, "buy", 10)), "goods_id", "left_semi").count()
    assert offered > popular > 0, (offered, popular)
