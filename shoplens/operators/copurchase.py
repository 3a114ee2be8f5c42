"""Items bought together by the same users (also-bought pairs).

Only items bought by at least ``min_users`` distinct users can belong to a
pair with that many shared buyers, so others are pruned before any pair is
formed.  Pairs come from a self join of (user, item) rows on the user; a
buyer of many items is split into salt groups so that one busy account's
pairs are produced by several tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.cleaning import over_clean_log

# Distinct items per salt group of one buyer: bounds the pairs one task makes
# for a single user to about ITEMS_PER_SALT times the user's item count.
ITEMS_PER_SALT = 256


def shared_pairs(members: DataFrame, group: str, minimum: int) -> DataFrame:
    """Item pairs (``goods_a < goods_b``) that at least ``minimum`` groups share, with that number as ``shared``.

    ``members`` holds each (``group``, ``goods_id``) once.
    """
    popular = members.groupBy("goods_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= minimum).select("goods_id")
    candidates = members.join(popular, "goods_id", "left_semi")
    sized = candidates.join(
        candidates.groupBy(group).agg(F.count(F.lit(1)).alias("items")).where(F.col("items") >= 2), group
    ).withColumn("salts", F.ceil(F.col("items") / F.lit(ITEMS_PER_SALT)).cast("int"))
    left = sized.select(
        group,
        F.col("goods_id").alias("goods_a"),
        F.pmod(F.xxhash64("goods_id"), F.col("salts")).cast("int").alias("salt"),
    )
    right = sized.select(
        group,
        F.col("goods_id").alias("goods_b"),
        F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
    )
    pairs = left.join(right, [group, "salt"]).where(F.col("goods_a") < F.col("goods_b"))
    return pairs.groupBy("goods_a", "goods_b").agg(F.count(F.lit(1)).alias("shared")).where(F.col("shared") >= minimum)


def goods_co_purchase(log: DataFrame, min_users: int = 2) -> DataFrame:
    """Unordered item pairs (``goods_a < goods_b``) with at least ``min_users`` common buyers."""
    bought = log.where(F.col("behavior") == "buy").select("customer_id", "goods_id").distinct()
    return shared_pairs(bought, "customer_id", min_users).withColumnRenamed("shared", "users")


# DuckDB reference SQL for the tests: a plain self join of buyers and items.
GOODS_CO_PURCHASE_SQL = over_clean_log("""
, ub AS (SELECT DISTINCT customer_id, goods_id FROM L WHERE behavior = 'buy')
SELECT a.goods_id AS goods_a, b.goods_id AS goods_b, count(*) AS users
FROM ub a JOIN ub b ON a.customer_id = b.customer_id AND a.goods_id < b.goods_id
GROUP BY ALL HAVING count(*) >= 2
""")
