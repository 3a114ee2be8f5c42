"""Audits of the raw log and the steps that turn it into the clean log.

Cleaning runs as one lazy plan: drop rows with a NULL column or an unknown
behavior, keep the analysed period (a range on the raw ``tsp`` that reaches
the Parquet scan), keep one copy of repeated rows, then derive local time.
The deduplication is the plan's only shuffle; it hashes on all five columns,
so one very active account is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import (
    epoch_seconds,
    is_behavior,
    normalize_behavior,
    with_local_time,
)
from shoplens.schema import CLEAN_COLUMNS, DEFAULT_PERIOD, RAW_COLUMNS, Period

AUDIT_REASONS = ("null_column", "bad_behavior", "duplicate", "out_of_window", "kept")


def find_duplicates(raw: DataFrame) -> DataFrame:
    """Rows that occur more than once, compared exactly as stored, with ``copies``.

    NULL equals NULL here, as in any grouping.
    """
    return (
        raw.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def non_null_counts(raw: DataFrame) -> DataFrame:
    """One row: the number of non-NULL values of each log column."""
    return raw.agg(*[F.count(c).alias(f"{c}_count") for c in RAW_COLUMNS])


def enforce_contract(raw: DataFrame) -> DataFrame:
    """Normalize ``behavior``; drop rows with a NULL column or an unknown behavior."""
    df = raw.withColumn("behavior", normalize_behavior("behavior"))
    # Spelled out column by column, the conditions reach the scan and equal those that joins add.
    return df.where(" and ".join(f"{c} is not null" for c in RAW_COLUMNS)).where(is_behavior("behavior"))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in all five log columns."""
    return df.select(*RAW_COLUMNS).distinct()


def window_bounds(period: Period = DEFAULT_PERIOD) -> tuple[int, int]:
    """The period's inclusive bounds in epoch seconds."""
    return epoch_seconds(period.start, period.tz), epoch_seconds(period.end, period.tz)


def keep_window(df: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Keep rows from ``period.start`` to ``period.end``, both bounds included."""
    lo, hi = window_bounds(period)
    return df.where(F.col("tsp").between(lo, hi))


# Epoch seconds whose local time falls in years 1 to 9999 (a day of margin for
# any zone offset): the range Python and most client tools can represent.
CLIENT_SAFE_EPOCH = (-62135596800 + 86400, 253402300799 - 86400)


def out_of_window(raw: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Distinct valid rows that the time window removes, with their local ``event_ts``.

    The period's UTC offset holds for all times, without historical changes.
    ``event_ts`` is NULL for times outside years 1 to 9999 (such as a
    millisecond value stored as seconds), which clients could not load.
    """
    lo, hi = window_bounds(period)
    valid = drop_duplicates(enforce_contract(raw).where(~F.col("tsp").between(lo, hi)))
    local = with_local_time(valid, period.tz, within=window_bounds(period)).withColumn(
        "event_ts", F.when(F.col("tsp").between(*CLIENT_SAFE_EPOCH), F.col("event_ts"))
    )
    return local.select(*RAW_COLUMNS, "event_ts")


def clean_log(raw: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The clean log: valid, in-period, deduplicated rows with local time columns."""
    kept = drop_duplicates(keep_window(enforce_contract(raw), period))
    return with_local_time(kept, period.tz, within=window_bounds(period))


def merge_sources(sources: dict[str, DataFrame], period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Each distinct in-period event of all sources once, with a flag per source that holds it.

    ``sources`` maps flag names to valid events with the five log columns.
    """
    tagged = [
        keep_window(rows, period).select(*RAW_COLUMNS, *[F.lit(other == name).alias(other) for other in sources])
        for name, rows in sources.items()
    ]
    merged = reduce(DataFrame.unionByName, tagged).groupBy(*RAW_COLUMNS).agg(*[F.max(name).alias(name) for name in sources])
    timed = with_local_time(merged, period.tz, within=window_bounds(period))
    return timed.select(*CLEAN_COLUMNS, *sources)


def time_bounds(log: DataFrame) -> DataFrame:
    """One row: the earliest and latest ``event_ts`` (both NULL on an empty log)."""
    return log.agg(F.min("event_ts").alias("min_ts"), F.max("event_ts").alias("max_ts"))


def clean_log_audit(raw: DataFrame, period: Period = DEFAULT_PERIOD, fail_if_empty: bool = True) -> DataFrame:
    """Account for every raw row: kept, or the first cleaning rule that removed it.

    Reasons in order: ``null_column``, ``bad_behavior``, ``duplicate`` (all but
    one copy of a group of equal valid rows), ``out_of_window``, ``kept``.  One
    aggregation over the groups of equal rows gives all five counts.  With
    ``fail_if_empty`` the query raises when nothing is kept from a non-empty
    input, so a broken delivery cannot pass silently.
    """
    lo, hi = window_bounds(period)
    norm = normalize_behavior("behavior")
    has_null = F.greatest(*[F.col(c).isNull() for c in RAW_COLUMNS])
    tagged = raw.select(
        *[c for c in RAW_COLUMNS if c != "behavior"],
        norm.alias("behavior"),
        F.when(has_null, F.lit("null_column"))
        .when(~is_behavior(norm), F.lit("bad_behavior"))
        .alias("rejected"),
    )
    # Copies are few, so rows are dealt out first: a task that counted them in its part of the file would hold nearly all of it.
    groups = tagged.repartition(*RAW_COLUMNS).groupBy(*RAW_COLUMNS, "rejected").agg(F.count(F.lit(1)).alias("n"))
    valid_group = F.col("rejected").isNull()
    in_window = F.col("tsp").between(lo, hi)
    totals = groups.agg(
        F.coalesce(F.sum(F.when(F.col("rejected") == "null_column", F.col("n"))), F.lit(0)).alias("null_column"),
        F.coalesce(F.sum(F.when(F.col("rejected") == "bad_behavior", F.col("n"))), F.lit(0)).alias("bad_behavior"),
        F.coalesce(F.sum(F.when(valid_group, F.col("n") - 1)), F.lit(0)).alias("duplicate"),
        F.count_if(valid_group & ~in_window).alias("out_of_window"),
        F.count_if(valid_group & in_window).alias("kept"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
    )
    if fail_if_empty:
        totals = totals.withColumn(
            "kept",
            F.when(
                (F.col("kept") == 0) & (F.col("total") > 0),
                F.raise_error(F.lit("cleaning kept no rows of a non-empty log")).cast("bigint"),
            ).otherwise(F.col("kept")),
        )
    stacked = ", ".join(f"'{r}', {r}" for r in AUDIT_REASONS)
    return totals.selectExpr(f"stack({len(AUDIT_REASONS)}, {stacked}) as (reason, rows)").select(
        "reason", F.col("rows").cast("bigint").alias("rows")
    )


def goods_category_conflicts(log: DataFrame) -> DataFrame:
    """Items carried under two or more categories, with their row counts."""
    per_pair = log.groupBy("goods_id", "category").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_pair.groupBy("goods_id")
        .agg(F.count(F.lit(1)).alias("categories"), F.sum("n").alias("rows"))
        .where(F.col("categories") >= 2)
    )


# DuckDB reference SQL over a ``behavior_log`` view, used by the tests.  The
# clean log L is written out independently of the Spark plan; local time is
# UTC+8 (Asia/Shanghai has had no daylight saving since 1991).
CLEAN_LOG_SQL = """
WITH norm AS (
  SELECT customer_id, goods_id, category, tsp,
         translate(trim(behavior, ' ' || chr(9) || chr(13) || chr(10)),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS behavior
  FROM behavior_log
), valid AS (
  SELECT DISTINCT customer_id, goods_id, category, behavior, tsp FROM norm
  WHERE customer_id IS NOT NULL AND goods_id IS NOT NULL AND category IS NOT NULL
    AND tsp IS NOT NULL AND behavior IN ('pv', 'fav', 'cart', 'buy')
), located AS (
  SELECT *, make_timestamp(tsp * 1000000) + INTERVAL 8 HOUR AS event_ts FROM valid
)
SELECT customer_id, goods_id, category, behavior, tsp, event_ts,
       CAST(event_ts AS DATE) AS event_date,
       strftime(event_ts, '%H:%M:%S') AS event_time,
       CAST(hour(event_ts) AS INTEGER) AS event_hour
FROM located
WHERE tsp BETWEEN 1511539200 AND 1512316800
"""


def over_clean_log(body: str) -> str:
    """Reference SQL with the clean log available as ``L``."""
    return f"WITH L AS ({CLEAN_LOG_SQL})\n{body}"


FIND_DUPLICATE_ROWS_SQL = """
SELECT customer_id, goods_id, category, behavior, tsp, count(*) AS copies
FROM behavior_log GROUP BY ALL HAVING count(*) > 1
"""

NON_NULL_COUNTS_SQL = """
SELECT count(customer_id) AS customer_id_count, count(goods_id) AS goods_id_count,
       count(category) AS category_count, count(behavior) AS behavior_count, count(tsp) AS tsp_count
FROM behavior_log
"""

OUT_OF_WINDOW_ROWS_SQL = CLEAN_LOG_SQL.replace(
    "WHERE tsp BETWEEN 1511539200 AND 1512316800",
    "WHERE tsp < 1511539200 OR tsp > 1512316800",
).replace(
    "make_timestamp(tsp * 1000000) + INTERVAL 8 HOUR AS event_ts",
    "CASE WHEN tsp BETWEEN -62135510400 AND 253402214399"
    " THEN make_timestamp(tsp * 1000000) + INTERVAL 8 HOUR END AS event_ts",
).replace(
    """,
       CAST(event_ts AS DATE) AS event_date,
       strftime(event_ts, '%H:%M:%S') AS event_time,
       CAST(hour(event_ts) AS INTEGER) AS event_hour""",
    "",
)

LOG_TIME_BOUNDS_SQL = over_clean_log("SELECT min(event_ts) AS min_ts, max(event_ts) AS max_ts FROM L")

CLEAN_LOG_AUDIT_SQL = """
WITH tagged AS (
  SELECT customer_id, goods_id, category, tsp,
         translate(trim(behavior, ' ' || chr(9) || chr(13) || chr(10)),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS b,
         customer_id IS NULL OR goods_id IS NULL OR category IS NULL OR behavior IS NULL OR tsp IS NULL AS has_null
  FROM behavior_log
), groups AS (
  SELECT customer_id, goods_id, category, b, tsp, count(*) AS n FROM tagged
  WHERE NOT has_null AND b IN ('pv', 'fav', 'cart', 'buy') GROUP BY ALL
), reasons AS (
  SELECT 'null_column' AS reason, (SELECT count(*) FROM tagged WHERE has_null) AS rows
  UNION ALL SELECT 'bad_behavior', (SELECT count(*) FROM tagged WHERE NOT has_null AND b NOT IN ('pv', 'fav', 'cart', 'buy'))
  UNION ALL SELECT 'duplicate', (SELECT coalesce(sum(n - 1), 0) FROM groups)
  UNION ALL SELECT 'out_of_window', (SELECT count(*) FROM groups WHERE tsp NOT BETWEEN 1511539200 AND 1512316800)
  UNION ALL SELECT 'kept', (SELECT count(*) FROM groups WHERE tsp BETWEEN 1511539200 AND 1512316800)
)
SELECT reason, CAST(rows AS BIGINT) AS rows FROM reasons
"""

GOODS_CATEGORY_CONFLICTS_SQL = over_clean_log("""
SELECT goods_id, count(DISTINCT category) AS categories, count(*) AS rows
FROM L GROUP BY goods_id HAVING count(DISTINCT category) >= 2
""")
