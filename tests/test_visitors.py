"""Visitor ranges, frequent items, picks of similar users and renamed logs."""

from itertools import combinations_with_replacement
from random import Random

import pytest
from pyspark.sql import functions as F

from shoplens.operators import heavy_hitters, products, recommend
from shoplens.plans import jobs, reports
from shoplens.plans.inputs import clean
from shoplens.schema import RAW_COLUMNS
from shoplens.sources.log import name_columns
from tests.conftest import data_dir


def test_ranges_from_stored_days(spark, tmp_path):
    d, table = data_dir("sf0.1"), str(tmp_path / "days")
    found = {(r.first_date, r.last_date): (r.visitors, r.buyers) for r in jobs.visitor_ranges(spark, d, table).collect()}
    users = clean(spark, d).groupBy("event_date", "customer_id").agg(F.max(F.col("behavior") == "buy").alias("bought")).toPandas()
    days = sorted(users.event_date.unique())
    assert set(found) == set(combinations_with_replacement(days, 2))
    for (first, last), counts in found.items():
        inside = users[(users.event_date >= first) & (users.event_date <= last)]
        for count, exact in zip(counts, (inside.customer_id.nunique(), inside[inside.bought].customer_id.nunique())):
            assert count == exact if exact < 1000 else abs(count - exact) <= 0.03 * exact


def test_new_and_grown_days_are_summarised_and_others_kept(spark, tmp_path):
    table, log = str(tmp_path / "days"), str(tmp_path / "behavior_log.parquet")
    # Made-up events on three days.
    rows = lambda day, users: spark.createDataFrame([(u, 1, 1, "pv" if u % 2 else "buy", 1511539200 + 86400 * day) for u in users], "customer_id long, goods_id long, category long, behavior string, tsp long")
    states = []
    for day, users in ((0, range(10)), (1, range(5, 15)), (0, range(20, 22))):
        rows(day, users).write.mode("append").parquet(log)
        found = jobs.visitor_ranges(spark, str(tmp_path), table).collect()
        states.append(({(r.first_date.day, r.last_date.day): (r.visitors, r.buyers) for r in found}, spark.read.parquet(table).count()))
    assert states == [({(25, 25): (10, 5)}, 1), ({(25, 25): (10, 5), (25, 26): (15, 8), (26, 26): (10, 5)}, 2), ({(25, 25): (12, 6), (25, 26): (17, 9), (26, 26): (10, 5)}, 3)]


@pytest.mark.parametrize("steep", [True, False])
def test_frequent_items_within_their_error(spark, steep):
    goods = F.floor(F.pow(F.rand(4), 6.0 if steep else 1.0) * 60_000).cast("long")
    log = spark.range(0, 400_000, numPartitions=6).select(goods.alias("goods_id"), F.lit("pv").alias("behavior")).checkpoint()
    exact = {r.goods_id: r.events for r in log.groupBy("goods_id").agg(F.count("*").alias("events")).collect()}
    k, counters = 20, 4000
    found = heavy_hitters.approx_top_goods(log, "pv", k, counters).collect()
    assert [r["rank"] for r in sorted(found, key=lambda r: (-r.events, r.goods_id))] == list(range(1, k + 1))
    assert all(0 <= exact[r.goods_id] - r.events <= 400_000 / counters for r in found)
    least = sorted(exact.values())[-k] + 400_000 / counters
    assert {g for g, n in exact.items() if n > least} <= {r.goods_id for r in found}


def test_similar_users_beat_bestsellers(spark, tmp_path):
    d = data_dir("sf0.1")
    picks = jobs.similar_user_picks(spark, d, str(tmp_path)).toPandas()
    accuracy = jobs.read_table(spark, f"{tmp_path}/accuracy").first()
    owned = jobs.recommend.latest_purchases(jobs.orders(spark, d)).toPandas()
    learned = {"backtest": owned[~owned.latest], "current": owned}
    sizes = picks.groupby(["run", "customer_id"])["rank"].agg(["count", "max"])
    assert (sizes == 20).all().all() and len(sizes) == sum(rows.customer_id.nunique() for rows in learned.values())
    for run, rows in learned.items():
        assert not len(picks[picks.run == run].merge(rows, on=["customer_id", "goods_id"])) and picks[picks.run == run].goods_id.isin(rows.goods_id).all()
    counts = learned["backtest"].goods_id.value_counts().reset_index().sort_values(["count", "goods_id"], ascending=[False, True]).goods_id.tolist()
    mine = learned["backtest"].groupby("customer_id").goods_id.agg(set)
    withheld = owned[owned.latest]
    bestseller_hits = sum(g in [b for b in counts[:200] if b not in mine[c]][:20] for c, g in zip(withheld.customer_id, withheld.goods_id))
    assert accuracy.withheld == len(withheld) >= 1000 and accuracy.hits > bestseller_hits


def _weighed_one_by_one(owned, k):
    """The picks by their definition, from all companions of every item."""
    buyers, mine = {}, {}
    for user, item in owned:
        buyers.setdefault(item, set()).add(user)
        mine.setdefault(user, set()).add(item)
    gain = lambda have, new: max(len(buyers[have] & buyers[new]) - len(buyers[have]) * len(buyers[new]) / len(mine), 0) if len(buyers[have] & buyers[new]) > 1 else 0
    gains = {(have, new): gain(have, new) / (len(buyers[have]) + recommend.CAUTION) for have in buyers for new in buyers if have != new}
    score = lambda user, item: len(buyers[item]) / len(mine) + sum(gains[have, item] for have in mine[user])
    return {user: sorted(set(buyers) - mine[user], key=lambda item: (-round(score(user, item), 12), item))[:k] for user in mine}


def _most_rows(plan):
    """The most rows that any step of an executed plan gave."""
    below = [getattr(plan, inner)() for inner, name in (("executedPlan", "AdaptiveSparkPlan"), ("plan", "QueryStage")) if name in plan.getClass().getSimpleName()]
    children = plan.children()
    below += [children.apply(i) for i in range(children.size())]
    rows = plan.metrics().get("numOutputRows")
    return max([rows.get().value() if rows.isDefined() else 0, *map(_most_rows, below)])


def test_bestsellers_with_many_companions(spark):
    # Made-up purchases: nearly everyone has one of three bestsellers, so these have almost all other items as companions.
    draw = Random(5)
    owned = {(user, item) for user in range(1500) for item in [draw.randrange(3), *(3 + int(600 * draw.random() ** 2) for _ in range(draw.randrange(1, 9)))]}
    rows = spark.createDataFrame(sorted(owned), "customer_id long, goods_id long").checkpoint()
    picks = {}
    found = recommend.similar_user_picks(rows, 4)
    for r in sorted(found.collect()):
        picks.setdefault(r.customer_id, []).append(r.goods_id)
    assert picks == _weighed_one_by_one(owned, 4)
    assert _most_rows(found._jdf.queryExecution().executedPlan()) < 30 * len(owned)


def test_column_names_and_order_do_not_matter(spark):
    log = spark.read.parquet(f"{data_dir('odd')}/behavior_log.parquet").select(*RAW_COLUMNS)
    names = {"Tsp": "customer_id", "a.b": "goods_id", "tsp": "category", "customer_id": "behavior", "x": "tsp"}
    other = log.select(*[F.col(standard).alias(name) for name, standard in reversed(names.items())], F.lit(1).alias("more"))
    found = name_columns(other, names)
    assert found.dtypes == log.dtypes and found.exceptAll(log).count() == log.exceptAll(found).count() == 0
    for wrong in (dict(list(names.items())[1:]), names | {"more": "tsp"}, names | {"x": "time"}):
        with pytest.raises(ValueError, match="mapping"):
            name_columns(other, wrong)
    for doubled in (other.drop("x"), other.select("*", F.lit(1).alias("x"))):
        with pytest.raises(ValueError, match="one column 'x'"):
            name_columns(doubled, names)


def test_price_history_is_the_same_on_a_rerun(spark, tmp_path):
    d, table = data_dir("sf0.001"), str(tmp_path / "prices")
    first, second = (jobs.publish_price_history(spark, d, table) for _ in range(2))
    assert first.count() > 0 and first.exceptAll(second).count() == second.exceptAll(first).count() == 0


def test_listed_users_add_up(spark, tmp_path):
    contacts = jobs.publish_campaign_list(spark, data_dir("sf0.01"), str(tmp_path))
    assert jobs.read_table(spark, f"{tmp_path}/listed_users").agg(F.sum("users")).first()[0] == contacts.count() > 0
