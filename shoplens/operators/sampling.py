"""Subsets of a log: stable samples of whole users, and consecutive runs by user and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.cleaning import over_clean_log

# Hash buckets used to turn a fraction into a threshold.
SAMPLE_BUCKETS = 1 << 20
DEFAULT_SALT = "shoplens-user-sample"


def sample_users(log: DataFrame, fraction: float = 0.01, salt: str = DEFAULT_SALT) -> DataFrame:
    """Rows of a hash-chosen set of users: each user is all in or all out.

    Membership depends only on ``customer_id`` and ``salt``, so it is the same
    across reruns, row orders, partitionings and larger data sets; no shuffle
    is needed.
    """
    bucket = F.pmod(F.xxhash64(F.col("customer_id"), F.lit(salt)), F.lit(SAMPLE_BUCKETS))
    return log.where(bucket < F.lit(int(round(fraction * SAMPLE_BUCKETS))))


# Rows of a log in their working order.
LOG_ORDER = ("customer_id", "tsp", "goods_id", "category", "behavior")


def with_position(rows: DataFrame, order: tuple[str, ...] = LOG_ORDER) -> DataFrame:
    """``rows`` with their place in the order, from 1 without gaps.

    Tasks sort ranges of the order.  A range's first place follows from the sizes of those before it, so only these
    sizes ever meet in one task.
    """
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # A row's id holds its range in the upper bits and its place in the range, from 0, in the lower 33.
    placed = ranges.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    number = F.shiftright("place", 33)
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    begins = placed.groupBy(number.alias("range")).agg(F.count(F.lit(1)).alias("rows")).select(
        "range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")
    )
    position = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.withColumn("range", number).join(F.broadcast(begins), "range").select(*rows.columns, position.alias("position"))


def working_subsets(log: DataFrame, n: int = 200_000) -> DataFrame:
    """The whole log with each row's ``position`` by user and time, and its ``subset``: 1 for the first ``n`` rows, and so on."""
    return with_position(log).withColumn("subset", F.floor((F.col("position") - 1) / n) + 1)


# DuckDB reference SQL for the tests.
WORKING_SUBSETS_SQL = over_clean_log("""
, p AS (SELECT *, row_number() OVER (ORDER BY customer_id, tsp, goods_id, category, behavior) AS position FROM L)
SELECT *, (position - 1) // 200000 + 1 AS subset FROM p
""")
