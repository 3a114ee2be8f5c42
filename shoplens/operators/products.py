"""Goods and categories: purchase counts, histograms, repurchase and top-k.

Top-k lists use ``orderBy().limit(k)``, which keeps the best ``k`` rows per
task before a single small merge, so no task ever holds all items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.cleaning import over_clean_log

from shoplens.functions import BEHAVIORS, ratio


def buy_counts(log: DataFrame, key: str = "goods_id") -> DataFrame:
    """Purchases per item (or per ``key``); keys never bought are absent."""
    return (
        log.where(F.col("behavior") == "buy")
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("buy_times"))
    )


def buy_histogram(counts: DataFrame, name: str) -> DataFrame:
    """How many keys were bought exactly n times, by ascending n."""
    return counts.groupBy("buy_times").agg(F.count(F.lit(1)).alias(name)).orderBy("buy_times")


def popular(counts: DataFrame, min_buys: int) -> DataFrame:
    """Keys bought at least ``min_buys`` times (inclusive), largest first."""
    key = [c for c in counts.columns if c != "buy_times"][0]
    return counts.where(F.col("buy_times") >= min_buys).orderBy(F.desc("buy_times"), key)


def repurchase_rate(counts: DataFrame) -> DataFrame:
    """Share of purchased keys bought more than once, by anyone."""
    return counts.agg(
        F.count(F.lit(1)).alias("purchased"),
        F.count_if(F.col("buy_times") == 1).alias("purchased_once"),
    ).withColumn("repurchase_rate", ratio(F.col("purchased") - F.col("purchased_once"), F.col("purchased")))


def top_k(counts: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """The ``k`` keys with the highest ``value``, ties to the smaller key, ranked 1..k."""
    best = counts.orderBy(F.desc(value), F.asc(key)).limit(k)
    return best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc(value), F.asc(key))).cast("int")
    )


def top_goods(log: DataFrame, behavior: str, k: int = 20) -> DataFrame:
    """The ``k`` items with the most rows of one behavior: ``goods_id``, ``events``, ``rank``."""
    counts = (
        log.where(F.col("behavior") == behavior)
        .groupBy("goods_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return top_k(counts, "goods_id", "events", k)


def _funnel_counts():
    return [F.count_if(F.col("behavior") == b).alias(b) for b in BEHAVIORS]


def goods_behavior_counts(log: DataFrame) -> DataFrame:
    """Per item: rows of each behavior, distinct users, and purchases per view."""
    per_user = log.groupBy("goods_id", "customer_id").agg(*_funnel_counts())
    return (
        per_user.groupBy("goods_id")
        .agg(*[F.sum(b).alias(b) for b in BEHAVIORS], F.count(F.lit(1)).alias("users"))
        .withColumn("view_to_buy", ratio("buy", "pv"))
    )


def category_behavior_counts(log: DataFrame) -> DataFrame:
    """Per category: rows of each behavior, distinct items and users, purchases per view."""
    return (
        log.groupBy("category")
        .agg(
            *_funnel_counts(),
            F.count_distinct("goods_id").alias("goods"),
            F.count_distinct("customer_id").alias("users"),
        )
        .withColumn("view_to_buy", ratio("buy", "pv"))
    )


def top_goods_per_category(log: DataFrame, k: int = 3) -> DataFrame:
    """Within each category, the ``k`` most-bought items (ties to the smaller id).

    The rank filter is applied per task before the shuffle on category
    (window group limit), so a large category sends only ``k`` rows per task.
    """
    counts = (
        log.where(F.col("behavior") == "buy")
        .groupBy("category", "goods_id")
        .agg(F.count(F.lit(1)).alias("buy_times"))
    )
    w = Window.partitionBy("category").orderBy(F.desc("buy_times"), F.asc("goods_id"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("category", "goods_id", "buy_times", "rank")
    )


def user_repurchase_rate(log: DataFrame) -> DataFrame:
    """Share of buyers who bought one item at least twice."""
    per_item = (
        log.where(F.col("behavior") == "buy")
        .groupBy("customer_id", "goods_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_user = per_item.groupBy("customer_id").agg(F.max(F.col("n") >= 2).alias("repeat"))
    return per_user.agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if("repeat").alias("repeat_buyers"),
    ).withColumn("rate", ratio("repeat_buyers", "buyers"))


# DuckDB reference SQL for the tests (see ``cleaning.over_clean_log``).
def _buys_sql(key: str) -> str:
    return f"SELECT {key}, count(*) AS buy_times FROM L WHERE behavior = 'buy' GROUP BY {key}"


GOODS_BUY_COUNTS_SQL = over_clean_log(_buys_sql("goods_id"))
CATEGORY_BUY_COUNTS_SQL = over_clean_log(_buys_sql("category"))
GOODS_BUY_HISTOGRAM_SQL = over_clean_log(
    f"SELECT buy_times, count(*) AS goods FROM ({_buys_sql('goods_id')}) GROUP BY buy_times"
)
CATEGORY_BUY_HISTOGRAM_SQL = over_clean_log(
    f"SELECT buy_times, count(*) AS categories FROM ({_buys_sql('category')}) GROUP BY buy_times"
)
POPULAR_GOODS_SQL = over_clean_log(f"SELECT * FROM ({_buys_sql('goods_id')}) WHERE buy_times >= 5")
POPULAR_CATEGORIES_SQL = over_clean_log(f"SELECT * FROM ({_buys_sql('category')}) WHERE buy_times >= 60")


def _repurchase_sql(key: str) -> str:
    return f"""
SELECT purchased, purchased_once, CAST(purchased - purchased_once AS DOUBLE) / nullif(purchased, 0) AS repurchase_rate
FROM (SELECT count(*) AS purchased, count(*) FILTER (WHERE buy_times = 1) AS purchased_once
      FROM ({_buys_sql(key)}))
"""


GOODS_REPURCHASE_RATE_SQL = over_clean_log(_repurchase_sql("goods_id"))
CATEGORY_REPURCHASE_RATE_SQL = over_clean_log(_repurchase_sql("category"))

GOODS_BEHAVIOR_COUNTS_SQL = over_clean_log("""
SELECT goods_id, count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'fav') AS fav,
       count(*) FILTER (WHERE behavior = 'cart') AS cart, count(*) FILTER (WHERE behavior = 'buy') AS buy,
       count(DISTINCT customer_id) AS users,
       CAST(count(*) FILTER (WHERE behavior = 'buy') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE behavior = 'pv'), 0) AS view_to_buy
FROM L GROUP BY goods_id
""")

CATEGORY_BEHAVIOR_COUNTS_SQL = over_clean_log("""
SELECT category, count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'fav') AS fav,
       count(*) FILTER (WHERE behavior = 'cart') AS cart, count(*) FILTER (WHERE behavior = 'buy') AS buy,
       count(DISTINCT goods_id) AS goods, count(DISTINCT customer_id) AS users,
       CAST(count(*) FILTER (WHERE behavior = 'buy') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE behavior = 'pv'), 0) AS view_to_buy
FROM L GROUP BY category
""")


def _top_goods_sql(behavior: str, k: int = 20) -> str:
    return over_clean_log(f"""
SELECT goods_id, events, CAST(rank AS INTEGER) AS rank FROM (
  SELECT goods_id, count(*) AS events, row_number() OVER (ORDER BY count(*) DESC, goods_id) AS rank
  FROM L WHERE behavior = '{behavior}' GROUP BY goods_id)
WHERE rank <= {k}
""")


TOP_VIEWED_GOODS_SQL = _top_goods_sql("pv")
TOP_CARTED_GOODS_SQL = _top_goods_sql("cart")
TOP_FAVORITED_GOODS_SQL = _top_goods_sql("fav")
TOP_BOUGHT_GOODS_SQL = _top_goods_sql("buy")

TOP_GOODS_PER_CATEGORY_SQL = over_clean_log("""
SELECT category, goods_id, buy_times, CAST(rank AS INTEGER) AS rank FROM (
  SELECT category, goods_id, count(*) AS buy_times,
         row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, goods_id) AS rank
  FROM L WHERE behavior = 'buy' GROUP BY category, goods_id)
WHERE rank <= 3
""")

USER_REPURCHASE_RATE_SQL = over_clean_log("""
SELECT buyers, repeat_buyers, CAST(repeat_buyers AS DOUBLE) / nullif(buyers, 0) AS rate
FROM (SELECT count(DISTINCT customer_id) AS buyers,
             count(DISTINCT customer_id) FILTER (WHERE n >= 2) AS repeat_buyers
      FROM (SELECT customer_id, goods_id, count(*) AS n FROM L WHERE behavior = 'buy' GROUP BY ALL))
""")
