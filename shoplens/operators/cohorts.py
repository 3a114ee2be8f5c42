"""New and returning users, retention cohorts and per-user profiles.

Everything starts from one row per user and active day, so a user's group is
bounded by the number of days in the log, however many events they have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.cleaning import over_clean_log

from shoplens.functions import BEHAVIORS, ratio


def active_days(log: DataFrame) -> DataFrame:
    """One row per (customer_id, event_date) with activity, plus the user's first date."""
    days = log.select("customer_id", "event_date").distinct()
    first = F.min("event_date").over(Window.partitionBy("customer_id"))
    return days.withColumn("first_date", first)


def daily_new_users(log: DataFrame) -> DataFrame:
    """Per day: users first seen that day and users seen on an earlier day."""
    days = active_days(log)
    return (
        days.groupBy("event_date")
        .agg(
            F.count_if(F.col("event_date") == F.col("first_date")).alias("new_users"),
            F.count_if(F.col("event_date") > F.col("first_date")).alias("returning_users"),
        )
        .orderBy("event_date")
    )


def daily_retention_cohorts(log: DataFrame) -> DataFrame:
    """Per first-visit cohort and day offset up to the last date: active users and retention."""
    days = active_days(log)
    active = (
        days.withColumn("day_offset", F.date_diff("event_date", "first_date").cast("int"))
        .groupBy(F.col("first_date").alias("cohort_date"), "day_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    last_date = log.agg(F.max("event_date")).scalar()
    cohorts = active.where(F.col("day_offset") == 0).select(
        "cohort_date", F.col("active_users").alias("cohort_users")
    )
    grid = cohorts.withColumn(
        "day_offset",
        F.explode(F.sequence(F.lit(0), F.date_diff(last_date, F.col("cohort_date")).cast("int"))),
    )
    return (
        grid.join(active, ["cohort_date", "day_offset"], "left")
        .select(
            "cohort_date",
            F.col("day_offset").cast("int").alias("day_offset"),
            "cohort_users",
            F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
        )
        .withColumn("retention", ratio("active_users", "cohort_users"))
        .orderBy("cohort_date", "day_offset")
    )


def user_behavior_profile(log: DataFrame) -> DataFrame:
    """One row per user: behavior counts, distinct items and categories, first and
    last activity, and active days."""
    profile = log.groupBy("customer_id").agg(
        *[F.count_if(F.col("behavior") == b).alias(b) for b in BEHAVIORS],
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    # Counted one by one: several distinct counts in one aggregation hold each row once for every count.
    for name, column in {"goods": "goods_id", "categories": "category", "active_days": "event_date"}.items():
        values = log.select("customer_id", column).distinct()
        profile = profile.join(values.groupBy("customer_id").agg(F.count(F.lit(1)).alias(name)), "customer_id")
    return profile.select("customer_id", *BEHAVIORS, "goods", "categories", "first_ts", "last_ts", "active_days")


# DuckDB reference SQL for the tests (see ``cleaning.over_clean_log``).
_FIRST = """
, firsts AS (SELECT customer_id, min(event_date) AS first_date FROM L GROUP BY customer_id)
, days AS (SELECT DISTINCT L.customer_id, L.event_date, f.first_date FROM L JOIN firsts f USING (customer_id))
"""

DAILY_NEW_USERS_SQL = over_clean_log(_FIRST + """
SELECT event_date, count(*) FILTER (WHERE event_date = first_date) AS new_users,
       count(*) FILTER (WHERE event_date > first_date) AS returning_users
FROM days GROUP BY event_date
""")

DAILY_RETENTION_COHORTS_SQL = over_clean_log(_FIRST + """
, sizes AS (SELECT first_date AS cohort_date, count(*) AS cohort_users FROM firsts GROUP BY first_date)
, grid AS (
  SELECT cohort_date, cohort_users,
         CAST(unnest(generate_series(0, date_diff('day', cohort_date, (SELECT max(event_date) FROM L)))) AS INTEGER) AS day_offset
  FROM sizes)
SELECT g.cohort_date, g.day_offset, g.cohort_users, count(d.customer_id) AS active_users,
       CAST(count(d.customer_id) AS DOUBLE) / g.cohort_users AS retention
FROM grid g LEFT JOIN days d ON d.first_date = g.cohort_date AND date_diff('day', d.first_date, d.event_date) = g.day_offset
GROUP BY g.cohort_date, g.day_offset, g.cohort_users
""")

USER_BEHAVIOR_PROFILE_SQL = over_clean_log("""
SELECT customer_id, count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'fav') AS fav,
       count(*) FILTER (WHERE behavior = 'cart') AS cart, count(*) FILTER (WHERE behavior = 'buy') AS buy,
       count(DISTINCT goods_id) AS goods, count(DISTINCT category) AS categories,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(DISTINCT event_date) AS active_days
FROM L GROUP BY customer_id
""")
