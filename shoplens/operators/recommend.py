"""Item recommendations from implicit feedback.

A user is offered the items they viewed, favorited or carted without buying,
and the store's bestsellers.  Both kinds get one score: the share of users who
bought the item, plus the user's own weighted actions on it.

Everyone needs ``k`` bestsellers that they haven't bought, so each user meets
as many of them as ``k`` and their own purchases together; no product of all
users and items is formed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import ratio
from shoplens.operators.copurchase import shared_pairs
from shoplens.operators.products import top_k

# Weight of each action that shows interest in an item not bought yet.
INTEREST_WEIGHTS = {"pv": 1.0, "fav": 2.0, "cart": 3.0}

# What one view adds to the score.  Held-out purchases changed little from 0.01 to 0.03.
INTEREST_SCORE = 0.02


def _interest() -> Column:
    return F.sum(sum(F.when(F.col("behavior") == b, w).otherwise(0.0) for b, w in INTEREST_WEIGHTS.items()))


def item_recommendations(log: DataFrame, k: int = 10) -> DataFrame:
    """Per user, the best ``k`` items not bought yet: ``customer_id``, ``goods_id``, ``category``, ``score``, ``rank``.

    An item under several categories is shown with the smallest one.
    """
    is_buy = F.col("behavior") == "buy"
    pair = ["customer_id", "goods_id"]
    own = log.groupBy(*pair).agg(_interest().alias("interest"), F.max(is_buy).alias("bought"))
    items = log.groupBy("goods_id").agg(F.min("category").alias("category"), F.count_if(is_buy).alias("buys"))
    users = own.groupBy("customer_id").agg(F.count_if("bought").alias("owned"))
    # The longest purchase history tells how many bestsellers anyone can need.
    longest = users.agg(F.max("owned")).first()[0] or 0
    bestsellers = top_k(items, "goods_id", "buys", k + longest).select("goods_id", "rank")
    offered = users.select("customer_id", F.explode(F.sequence(F.lit(1), (F.col("owned") + k).cast("int"))).alias("rank"))
    offered = offered.join(bestsellers, "rank").select(*pair, F.lit(0.0).alias("interest"), F.lit(False).alias("bought"))
    candidates = own.unionByName(offered).groupBy(*pair).agg(F.sum("interest").alias("interest"), F.max("bought").alias("bought"))
    everyone = users.agg(F.count(F.lit(1))).scalar()
    scored = candidates.where(~F.col("bought")).join(items, "goods_id").withColumn(
        "score", ratio(F.col("buys"), everyone) + INTEREST_SCORE * F.col("interest")
    )
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "goods_id")
    ranked = scored.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
    return ranked.select("customer_id", "goods_id", "category", "score", "rank")


# Buyers added to an item's own when its companions are weighed, so that a few shared buyers prove little.
CAUTION = 10

# So many of an item's best companions are offered to each of its buyers; others only where they can still matter.
NEAR = 32

# The faintest class of companions: each class holds scores half as large as the one before.
FAINTEST = 60


def _companions(owned: DataFrame, items: DataFrame, everyone: int) -> DataFrame:
    """Items bought together more often than by chance: what an owned ``goods_id`` adds to the ``score`` of ``offered``.

    ``share`` is the share of buyers who own the offered item, ``place`` its place among the companions, ``faint`` the class of its score.
    """
    pairs = shared_pairs(owned, "customer_id", 2)
    of = lambda item: items.select(F.col("goods_id").alias(item), F.col("buyers").alias(f"{item}_buyers"))
    chance = F.col("goods_a_buyers") * F.col("goods_b_buyers") / F.lit(everyone)
    beyond = pairs.join(of("goods_a"), "goods_a").join(of("goods_b"), "goods_b").withColumn("beyond", F.col("shared") - chance).where("beyond > 0")
    offer = lambda have, new: F.struct(
        F.col(have).alias("goods_id"), F.col(new).alias("offered"), (F.col("beyond") / (F.col(f"{have}_buyers") + CAUTION)).alias("score"),
        ratio(F.col(f"{new}_buyers"), F.lit(everyone)).alias("share"),
    )
    companions = beyond.select(F.explode(F.array(offer("goods_a", "goods_b"), offer("goods_b", "goods_a"))).alias("o")).select("o.*")
    best = Window.partitionBy("goods_id").orderBy(F.desc("score"), "offered")
    return companions.withColumns({"place": F.row_number().over(best), "faint": _faintness(F.col("score"))})


def _faintness(score: Column) -> Column:
    return F.coalesce(F.least(F.floor(-F.log2(score)), F.lit(FAINTEST)), F.lit(FAINTEST)).cast("int")


def _offers(owned: DataFrame, *rows: DataFrame) -> DataFrame:
    """What is known of each item offered to a buyer who doesn't own it: the sum of its scores, and its share."""
    own = owned.select("customer_id", "goods_id", F.lit(0.0).alias("score"), F.lit(0.0).alias("share"), F.lit(True).alias("own"))
    offered = reduce(DataFrame.unionByName, rows).withColumn("own", F.lit(False))
    # Dealt out by buyer once, the rows serve the sums of each item and the comparison of a buyer's items.
    merged = offered.unionByName(own).repartition("customer_id").groupBy("customer_id", "goods_id")
    return merged.agg(F.sum("score").alias("score"), F.max("share").alias("share"), F.max("own").alias("own")).where("not own").drop("own")


def similar_user_picks(owned: DataFrame, k: int = 20) -> DataFrame:
    """For each buyer the best ``k`` items that they don't own: ``customer_id``, ``rank``, ``goods_id``.

    ``owned`` holds each (``customer_id``, ``goods_id``) once.  An item's score is the share of buyers who own it, plus, for
    each item the buyer owns, the share of that item's buyers who own both beyond what chance would give.  Bestsellers
    fill the list where similar buyers offer too little; ties go to the smaller item.

    A bestseller has companions without number, nearly all too faint to bring an item among the best ``k``.  So the scores
    of bestsellers and near companions first tell what an item needs; fainter companions are looked at only down to
    the score at which all of them together can't make up for it, and added to the items still in question.
    """
    items = owned.groupBy("goods_id").agg(F.count(F.lit(1)).alias("buyers"))
    users = owned.groupBy("customer_id").agg(F.count(F.lit(1)).alias("owned"))
    longest, everyone = users.agg(F.coalesce(F.max("owned"), F.lit(0)), F.count(F.lit(1))).first()
    companions = _companions(owned, items, everyone).checkpoint()
    far = companions.where(F.col("place") > NEAR)
    near = owned.join(companions.where(F.col("place") <= NEAR), "goods_id").select("customer_id", F.col("offered").alias("goods_id"), "score", "share")

    reserve = 3 * k
    bestsellers = top_k(items, "goods_id", "buyers", reserve + longest).select("goods_id", "rank", ratio(F.col("buyers"), F.lit(everyone)).alias("share"))
    listed = users.select("customer_id", F.explode(F.sequence(F.lit(1), (F.col("owned") + reserve).cast("int"))).alias("rank"))
    popular = listed.join(F.broadcast(bestsellers), "rank").select("customer_id", "goods_id", F.lit(0.0).alias("score"), "share")

    # ``needed`` is what the k-th item has for sure.  ``open`` is what an item may still get from companions not looked at: half of
    # what one that isn't a listed bestseller lacks, so that few are looked at and few items stay in question.
    known = F.col("score") + F.col("share")
    kth = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc(known))) == k
    needed = _offers(owned, near, popular).withColumn("kth", kth).where("kth").select("customer_id", (known - 1e-9).alias("needed"))
    crowded = owned.join(far.where(F.col("place") == NEAR + 1).select("goods_id"), "goods_id")
    last = bestsellers.select((F.col("rank") - reserve).cast("long").alias("owned"), F.col("share").alias("last"))
    limits = (
        users.join(needed, "customer_id", "left")
        .join(F.broadcast(last), "owned", "left")
        .join(crowded.groupBy("customer_id").agg(F.count(F.lit(1)).alias("crowded")), "customer_id", "left")
        .select("customer_id", F.coalesce("needed", F.lit(0.0)).alias("needed"), F.coalesce("last", F.lit(0.0)).alias("last"), "crowded")
        .withColumn("open", F.when(F.col("crowded") > 0, F.greatest(F.col("needed") - F.col("last"), F.lit(0.0)) / 2).otherwise(0.0))
        .select("customer_id", "needed", "open", _faintness(F.col("open") / F.col("crowded")).alias("down_to"))
        .checkpoint()
    )
    crowded = crowded.join(limits.select("customer_id", "down_to"), "customer_id")
    looked_at = crowded.withColumn("faint", F.explode(F.sequence(F.lit(0), "down_to"))).join(far, ["goods_id", "faint"])
    fainter = looked_at.select("customer_id", F.col("offered").alias("goods_id"), "score", "share")

    hopeful = _offers(owned, near, popular, fainter).join(limits, "customer_id").where(known + F.col("open") >= F.col("needed"))
    rest = far.select(F.col("goods_id").alias("has"), F.col("offered").alias("goods_id"), F.col("score").alias("more"), "faint")
    scored = (
        hopeful.select("customer_id", "goods_id", "score", "share")
        .join(crowded.select("customer_id", F.col("goods_id").alias("has"), "down_to"), "customer_id", "left")
        .join(rest, ["has", "goods_id"], "left")
        .groupBy("customer_id", "goods_id")
        .agg((F.max("score") + F.sum(F.when(F.col("faint") > F.col("down_to"), F.col("more")).otherwise(0.0)) + F.max("share")).alias("score"))
    )
    best = Window.partitionBy("customer_id").orderBy(F.desc(F.round("score", 12)), "goods_id")
    return scored.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k).select("customer_id", "rank", "goods_id")


def latest_purchases(orders: DataFrame) -> DataFrame:
    """Each buyer's items, with ``latest`` true for the one first ordered last (the larger one of equals) if there are several."""
    pairs = orders.groupBy("customer_id", "goods_id").agg(F.min("order_ts").alias("since"))
    user = Window.partitionBy("customer_id")
    newest = F.row_number().over(user.orderBy(F.desc("since"), F.desc("goods_id"))) == 1
    return pairs.select("customer_id", "goods_id", (newest & (F.count(F.lit(1)).over(user) > 1)).alias("latest"))
