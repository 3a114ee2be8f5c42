"""Contact lists for campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.cleaning import over_clean_log
from shoplens.operators.value import SEGMENTED_USERS

# Segments of users who were active recently.
ACTIVE_SEGMENTS = ("key_value", "general_develop")


def campaign_list(log: DataFrame, segments: DataFrame, active: tuple[str, ...] = ACTIVE_SEGMENTS) -> DataFrame:
    """Active users per category that they favorited or carted in but never bought from, with an item and an hour to reach them.

    The item is the one of the latest such action, the hour the one with most of the user's events; ties go to the
    smaller of each.
    """
    wanted = F.col("behavior").isin("fav", "cart")
    latest = F.max_by("goods_id", F.when(wanted, F.struct("tsp", -F.col("goods_id"))))
    interest = log.where(F.col("behavior") != "pv").groupBy("category", "customer_id").agg(
        F.bool_or(F.col("behavior") == "buy").alias("bought"), latest.alias("goods_id")
    ).where("not bought")
    hours = log.groupBy("customer_id", "event_hour").agg(F.count(F.lit(1)).alias("n"))
    busiest = hours.groupBy("customer_id").agg(F.max_by("event_hour", F.struct("n", -F.col("event_hour"))).alias("contact_hour"))
    reachable = segments.where(F.col("segment").isin(*active)).join(busiest, "customer_id")
    return interest.join(reachable, "customer_id").select("category", "customer_id", "segment", "goods_id", "contact_hour")


def listed_users(contacts: DataFrame) -> DataFrame:
    """Users on a contact list per category."""
    return contacts.groupBy("category").agg(F.count(F.lit(1)).alias("users"))


# DuckDB reference SQL for the tests.
CAMPAIGN_LIST_SQL = over_clean_log(SEGMENTED_USERS + """
, i AS (SELECT category, customer_id, goods_id, row_number() OVER (PARTITION BY category, customer_id ORDER BY tsp DESC, goods_id) AS place
        FROM L WHERE behavior IN ('fav', 'cart'))
, h AS (SELECT customer_id, event_hour, row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, event_hour) AS place
        FROM L GROUP BY customer_id, event_hour)
SELECT category, customer_id, segment, goods_id, event_hour AS contact_hour
FROM i JOIN seg USING (customer_id) JOIN h USING (customer_id)
WHERE i.place = 1 AND h.place = 1 AND segment IN ('key_value', 'general_develop')
  AND NOT EXISTS (SELECT 1 FROM L WHERE behavior = 'buy' AND L.category = i.category AND L.customer_id = i.customer_id)
""")
