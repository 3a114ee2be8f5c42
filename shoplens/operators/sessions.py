"""Sessions: runs of a user's events with pauses of at most ``gap`` seconds.

Rows are first summarised per user and time block of ``gap`` seconds.  Two
events in one block are at most ``gap - 1`` seconds apart, so a block never
contains a session break, and a break before a block can only follow the
user's previous non-empty block.  The ordered window therefore runs over one
row per (user, block), at most ``period / gap`` rows per user no matter how
many events a very active account produces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.cleaning import over_clean_log

from shoplens.functions import local_time, ratio
from shoplens.schema import DEFAULT_PERIOD

DEFAULT_GAP = 1800


def session_blocks(events: DataFrame, gap: int = DEFAULT_GAP) -> DataFrame:
    """Per user and ``gap``-second block: first and last ``tsp``, events, views, purchases."""
    block = F.floor(F.col("tsp") / F.lit(gap)).cast("bigint")
    return events.groupBy("customer_id", block.alias("block")).agg(
        F.min("tsp").alias("first_tsp"),
        F.max("tsp").alias("last_tsp"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("behavior") == "pv").alias("pv"),
        F.count_if(F.col("behavior") == "buy").alias("buy"),
    )


def session_starts(blocks: DataFrame, gap: int = DEFAULT_GAP) -> DataFrame:
    """Block summaries with ``start_tsp``, the first second of the session that each belongs to."""
    w = Window.partitionBy("customer_id").orderBy("block")
    starts = (F.lag("last_tsp").over(w).isNull()) | (F.col("first_tsp") - F.lag("last_tsp").over(w) > gap)
    # First seconds rise with the blocks, so the latest start so far is the current session's.
    return blocks.withColumn("begins", F.when(starts, F.col("first_tsp"))).withColumn(
        "start_tsp", F.max("begins").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).drop("begins")


def sessions_from_blocks(blocks: DataFrame, gap: int = DEFAULT_GAP, tz: str = DEFAULT_PERIOD.tz) -> DataFrame:
    """Stitch block summaries into sessions (see the module docstring)."""
    sessions = session_starts(blocks, gap).groupBy("customer_id", "start_tsp").agg(
        F.max("last_tsp").alias("end_tsp"),
        F.sum("events").alias("events"),
        F.sum("pv").alias("pv"),
        F.sum("buy").alias("buy"),
    )
    return sessions.select(
        "customer_id",
        local_time("start_tsp", tz).alias("session_start"),
        local_time("end_tsp", tz).alias("session_end"),
        F.col("events").cast("bigint").alias("events"),
        F.col("pv").cast("bigint").alias("pv"),
        F.col("buy").cast("bigint").alias("buy"),
    )


def user_sessions(log: DataFrame, gap: int = DEFAULT_GAP, tz: str = DEFAULT_PERIOD.tz) -> DataFrame:
    """One row per session: user, local start and end, events, views and purchases."""
    return sessions_from_blocks(session_blocks(log, gap), gap, tz)


def session_bounce_rate(log: DataFrame, gap: int = DEFAULT_GAP, tz: str = DEFAULT_PERIOD.tz) -> DataFrame:
    """Sessions, sessions made only of views, and their share."""
    return (
        user_sessions(log, gap, tz)
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("pv") == F.col("events")).alias("bounced_sessions"),
        )
        .withColumn("bounce_rate", ratio("bounced_sessions", "sessions"))
    )


# DuckDB reference SQL for the tests: sessions from consecutive-row gaps,
# independent of the block method above.
NUMBERED_SESSIONS = """
, ordered AS (
  SELECT *, CASE WHEN tsp - lag(tsp) OVER (PARTITION BY customer_id ORDER BY tsp) <= 1800 THEN 0 ELSE 1 END AS starts
  FROM L)
, numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY tsp, starts DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM ordered)
"""
_SESSIONS = NUMBERED_SESSIONS + """
, sessions AS (
  SELECT customer_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
         count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'buy') AS buy
  FROM numbered GROUP BY customer_id, session_no)
"""

USER_SESSIONS_SQL = over_clean_log(_SESSIONS + "SELECT * FROM sessions")

SESSION_BOUNCE_RATE_SQL = over_clean_log(_SESSIONS + """
SELECT count(*) AS sessions, count(*) FILTER (WHERE pv = events) AS bounced_sessions,
       CAST(count(*) FILTER (WHERE pv = events) AS DOUBLE) / nullif(count(*), 0) AS bounce_rate
FROM sessions
""")
