"""Visitors of any range of days from stored daily summaries.

A summary is a sketch of the day's users.  Sketches of several days merge into one that
counts a returning user once, so a range is answered without the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sketches are exact up to 2**15 users; beyond, estimates stray by 0.6% as a rule and hardly ever by 2%.
LG_ENTRIES = 15
SUMMARY = "event_date date, events long, visitors binary, buyers binary"


def daily_summaries(log: DataFrame) -> DataFrame:
    """Per day: its events, and sketches of its visitors and buyers."""
    sketch = lambda users: F.theta_sketch_agg(users, LG_ENTRIES)
    # One row per user and day first, so a busy account weighs no more than others.
    users = log.groupBy("event_date", "customer_id").agg(F.count(F.lit(1)).alias("events"), F.bool_or(F.col("behavior") == "buy").alias("bought"))
    return users.groupBy("event_date").agg(
        F.sum("events").alias("events"), sketch(F.col("customer_id")).alias("visitors"), sketch(F.when(F.col("bought"), F.col("customer_id"))).alias("buyers")
    )


def changed_days(log: DataFrame, summaries: DataFrame) -> DataFrame:
    """The rows of ``log`` on days that have no summary yet, or have gained events since."""
    known = summaries.select("event_date", "events")
    changed = log.groupBy("event_date").agg(F.count(F.lit(1)).alias("events")).join(known, ["event_date", "events"], "left_anti")
    return log.join(F.broadcast(changed.select("event_date")), "event_date", "left_semi")


def visitor_ranges(summaries: DataFrame) -> DataFrame:
    """Distinct visitors and buyers from every first to every last day that has a summary."""
    days = summaries.agg(F.collect_list("event_date")).scalar()
    starts = summaries.withColumn("days", days).withColumn("first_date", F.explode(F.filter("days", lambda day: day <= F.col("event_date"))))
    so_far = Window.partitionBy("first_date").orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    count = lambda name: F.theta_sketch_estimate(F.theta_union_agg(name, LG_ENTRIES).over(so_far)).alias(name)
    return starts.select("first_date", F.col("event_date").alias("last_date"), count("visitors"), count("buyers"))
