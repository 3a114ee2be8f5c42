"""Approximate reports stay within their stated error bounds; k-means is a fixed point."""

from pyspark.sql import functions as F

from shoplens.operators import clustering, products, sampling, value
from shoplens.plans.inputs import clean
from tests.conftest import data_dir


def _log(spark):
    return clean(spark, data_dir("sf0.1"))


def test_approx_medians_rank_bound(spark):
    rf = value.recency_frequency(_log(spark))
    n = rf.count()
    m = value.approx_rf_medians(rf).first()
    for col, name in (("recency_hours", "recency_median"), ("frequency", "frequency_median")):
        lo = rf.where(F.col(col) < m[name]).count()
        hi = rf.where(F.col(col) <= m[name]).count()
        assert lo <= n / 2 + 0.01 * n and hi >= n / 2 - 0.01 * n


def test_approx_top_viewed(spark):
    log = _log(spark)
    counts = {r["goods_id"]: r["events"] for r in log.where("behavior = 'pv'").groupBy("goods_id").agg(F.count("*").alias("events")).collect()}
    n = sum(counts.values())
    ck = sorted(counts.values(), reverse=True)[19]
    got = products.top_goods(log, "pv", 20).collect()
    assert len(got) == min(20, len(counts))
    ids = {r["goods_id"] for r in got}
    for r in got:
        assert abs(r["events"] - counts[r["goods_id"]]) <= 0.001 * n
    for g, c in counts.items():
        if c >= ck + 0.002 * n:
            assert g in ids
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))


def test_kmeans_fixed_point(spark):
    rf = value.recency_frequency(clean(spark, data_dir("sf0.01")))
    out = clustering.rf_kmeans(rf, 4)
    pts = rf.join(out, "customer_id").collect()
    assert len(pts) == rf.count()
    import statistics

    rs = [p["recency_hours"] for p in pts]
    fs = [p["frequency"] for p in pts]
    mr, sr = statistics.fmean(rs), statistics.pstdev(rs)
    mf, sf = statistics.fmean(fs), statistics.pstdev(fs)

    def z(p):
        return ((p["recency_hours"] - mr) / sr if sr else 0.0, (p["frequency"] - mf) / sf if sf else 0.0)

    members = {}
    for p in pts:
        members.setdefault(p["cluster"], []).append(p)
    centers = {c: (statistics.fmean(z(p)[0] for p in ps), statistics.fmean(z(p)[1] for p in ps)) for c, ps in members.items()}
    for c, ps in members.items():
        assert abs(ps[0]["center_recency"] - statistics.fmean(p["recency_hours"] for p in ps)) < 1e-6
    for p in pts:
        zp = z(p)
        own = sum((a - b) ** 2 for a, b in zip(zp, centers[p["cluster"]]))
        for c in centers.values():
            assert own <= sum((a - b) ** 2 for a, b in zip(zp, c)) * (1 + 1e-6) + 1e-12


def test_sample_whole_users_and_stable(spark):
    log = _log(spark)
    s1 = sampling.sample_users(log, 0.3)
    s2 = sampling.sample_users(log.repartition(5), 0.3)
    users1 = {r[0] for r in s1.select("customer_id").distinct().collect()}
    users2 = {r[0] for r in s2.select("customer_id").distinct().collect()}
    assert users1 == users2
    per_user = log.groupBy("customer_id").count().where(F.col("customer_id").isin(list(users1)))
    assert per_user.agg(F.sum("count")).first()[0] == s1.count()
