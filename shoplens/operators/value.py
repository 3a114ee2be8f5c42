"""Customer value: recency and frequency, median cuts, four segments, drill-downs.

Median cuts are computed in the plan as scalar subqueries, so labelling users
is a projection, not a join.  Drill-downs pre-aggregate purchases per user
and item before the semi join with a segment's members, so a very active
buyer sends one row per item instead of one per purchase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.cleaning import over_clean_log

from shoplens.functions import BEHAVIORS, ratio, wall_clock
from shoplens.operators.patterns import HOURS
from shoplens.schema import DEFAULT_PERIOD

# Segment labels with their tier: recency below the cut is recent, frequency
# above the cut is frequent; a value equal to a cut counts as the weaker side.
SEGMENTS = ("key_value", "key_retain", "general_develop", "general_winback")
TIERS = {"key_value": "key", "key_retain": "key", "general_develop": "general", "general_winback": "general"}

# Accuracy of approximate medians: rank error about 1 / accuracy of users.
APPROX_MEDIAN_ACCURACY = 10000


def recency_frequency(log: DataFrame, as_of: str = DEFAULT_PERIOD.as_of, behaviors=None) -> DataFrame:
    """Per user: whole hours from the last event to ``as_of`` and the event count.

    All behaviors count by default; ``behaviors=["buy"]`` gives purchase
    recency and frequency and leaves non-buyers out.
    """
    rows = log if behaviors is None else log.where(F.col("behavior").isin(*behaviors))
    per_user = rows.groupBy("customer_id").agg(
        F.max("event_ts").alias("last_ts"), F.count(F.lit(1)).alias("frequency")
    )
    return per_user.select(
        "customer_id",
        F.timestamp_diff("HOUR", F.col("last_ts"), wall_clock(as_of)).cast("bigint").alias("recency_hours"),
        "frequency",
    )


def recency_median(rf: DataFrame) -> DataFrame:
    """The exact median of ``recency_hours`` over users (NULL when there are none)."""
    return rf.agg(F.median("recency_hours").cast("double").alias("recency_median"))


def frequency_median(rf: DataFrame) -> DataFrame:
    """The exact median of ``frequency`` over users."""
    return rf.agg(F.median("frequency").cast("double").alias("frequency_median"))


def approx_rf_medians(rf: DataFrame, accuracy: int = APPROX_MEDIAN_ACCURACY) -> DataFrame:
    """Both medians from mergeable quantile summaries, for very many users."""
    return rf.agg(
        F.percentile_approx("recency_hours", 0.5, accuracy).cast("double").alias("recency_median"),
        F.percentile_approx("frequency", 0.5, accuracy).cast("double").alias("frequency_median"),
    )


def segment_label(recency: Column, frequency: Column, r_cut: Column, f_cut: Column) -> Column:
    """The value segment for given cuts; NULL when an input is NULL."""
    recent = recency < r_cut
    frequent = frequency > f_cut
    return (
        F.when(recent & frequent, "key_value")
        .when(~recent & frequent, "key_retain")
        .when(recent & ~frequent, "general_develop")
        .when(~recent & ~frequent, "general_winback")
    )


def with_segments(rf: DataFrame, r_cut: float | None = None, f_cut: float | None = None) -> DataFrame:
    """``rf`` plus its ``segment``; a cut left as None is the exact median."""
    # Both medians come from one subquery, which shares its per-user rows with ``rf``.
    medians = F.struct(F.median("recency_hours").cast("double").alias("r"), F.median("frequency").cast("double").alias("f"))
    cuts = rf.agg(medians.alias("cuts")).scalar()
    r = F.lit(r_cut) if r_cut is not None else cuts["r"]
    f = F.lit(f_cut) if f_cut is not None else cuts["f"]
    return rf.withColumn("segment", segment_label(F.col("recency_hours"), F.col("frequency"), r, f))


def customer_segments(rf: DataFrame, r_cut: float | None = None, f_cut: float | None = None) -> DataFrame:
    """One row per user: ``customer_id`` and ``segment``."""
    return with_segments(rf, r_cut, f_cut).select("customer_id", "segment")


def segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Users per pair of earlier and later segment, with their share of the earlier one; users without one count as ``new``."""
    moved = after.withColumnRenamed("segment", "to_segment").join(before.withColumnRenamed("segment", "from_segment"), "customer_id", "left")
    pairs = moved.groupBy(F.coalesce("from_segment", F.lit("new")).alias("from_segment"), "to_segment").agg(F.count(F.lit(1)).alias("users"))
    everyone = F.sum("users").over(Window.partitionBy("from_segment"))
    return pairs.withColumn("share", ratio(F.col("users"), everyone))


def segment_counts(segments: DataFrame) -> DataFrame:
    """Users per segment."""
    return segments.groupBy("segment").agg(F.count("customer_id").alias("users")).orderBy("segment")


def _tier(col: str = "segment") -> Column:
    expr = None
    for seg, tier in TIERS.items():
        expr = (F.when(F.col(col) == seg, tier)) if expr is None else expr.when(F.col(col) == seg, tier)
    return expr


def segment_share(segments: DataFrame) -> DataFrame:
    """Each segment's users, its share of all users and its tier's share (four rows)."""
    counts = segment_counts(segments).withColumn("tier", _tier())
    everyone = F.sum("users").over(Window.partitionBy())
    tier_users = F.sum("users").over(Window.partitionBy("tier"))
    return counts.select(
        "segment",
        "tier",
        "users",
        ratio(F.col("users"), everyone).alias("share"),
        ratio(tier_users, everyone).alias("tier_share"),
    ).orderBy("segment")


def _member_buys(log: DataFrame, segments: DataFrame, segment: str, key: str) -> DataFrame:
    members = segments.where(F.col("segment") == segment).select("customer_id")
    per_user = (
        log.where(F.col("behavior") == "buy")
        .groupBy("customer_id", key)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_user.join(members, "customer_id", "left_semi")
        .groupBy(key)
        .agg(F.sum("n").alias("buy_times"))
    )


def segment_goods(log: DataFrame, segments: DataFrame, segment: str = "key_value") -> DataFrame:
    """Purchases per item by members of one segment, no limit."""
    return _member_buys(log, segments, segment, "goods_id")


def segment_categories(log: DataFrame, segments: DataFrame, segment: str = "key_value") -> DataFrame:
    """Purchases per category by members of one segment."""
    return _member_buys(log, segments, segment, "category")


def segment_top_picks(log: DataFrame, segments: DataFrame, segment: str = "key_value", k: int = 3) -> DataFrame:
    """A segment's top ``k`` items and top ``k`` categories by purchases."""
    from shoplens.operators.products import top_k

    parts = []
    for kind, key in (("goods", "goods_id"), ("category", "category")):
        counts = _member_buys(log, segments, segment, key).withColumnRenamed(key, "id")
        parts.append(top_k(counts, "id", "buy_times", k).select(F.lit(kind).alias("kind"), "id", "buy_times", "rank"))
    return parts[0].unionByName(parts[1])


def _per_user_behavior(log: DataFrame, *keys: str) -> DataFrame:
    return log.groupBy("customer_id", *keys).agg(
        *[F.count_if(F.col("behavior") == b).alias(b) for b in BEHAVIORS]
    )


def segment_funnel(log: DataFrame, segments: DataFrame) -> DataFrame:
    """Per segment: members, their rows of each behavior, buyers and conversion."""
    per_user = _per_user_behavior(log).join(segments, "customer_id")
    return (
        per_user.groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("users"),
            *[F.sum(b).cast("bigint").alias(b) for b in BEHAVIORS],
            F.count_if(F.col("buy") > 0).alias("buy_users"),
            F.count_if(F.col("pv") > 0).alias("pv_users"),
        )
        .withColumn("conversion", ratio("buy_users", "pv_users"))
        .drop("pv_users")
        .orderBy("segment")
    )


def segment_hourly_activity(log: DataFrame, segments: DataFrame) -> DataFrame:
    """Per segment and local hour: members' events and purchases, 24 rows per segment."""
    per_user = (
        log.groupBy("customer_id", "event_hour")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("behavior") == "buy").alias("buy"))
        .join(segments, "customer_id")
    )
    counts = per_user.groupBy("segment", "event_hour").agg(
        F.sum("events").alias("events"), F.sum("buy").alias("buy")
    )
    grid = (
        segments.where(F.col("segment").isNotNull())
        .select("segment")
        .distinct()
        .withColumn("event_hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))))
    )
    return (
        grid.join(counts, ["segment", "event_hour"], "left")
        .select(
            "segment",
            "event_hour",
            F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
            F.coalesce("buy", F.lit(0)).cast("bigint").alias("buy"),
        )
        .orderBy("segment", "event_hour")
    )


def frequency_histogram(rf: DataFrame) -> DataFrame:
    """Users with exactly n events, by n."""
    return rf.groupBy("frequency").agg(F.count(F.lit(1)).alias("users")).orderBy("frequency")


def recency_histogram(rf: DataFrame) -> DataFrame:
    """Users last active exactly n whole hours before ``as_of``, by n."""
    return rf.groupBy("recency_hours").agg(F.count(F.lit(1)).alias("users")).orderBy("recency_hours")


def growth_scorecard(log: DataFrame, as_of: str = DEFAULT_PERIOD.as_of) -> DataFrame:
    """The report's closing summary as ``stage``, ``metric``, ``value`` rows.

    Acquisition (bounce), activation (buy share, view to intent), retention
    (key and general tier shares) and revenue (visitor conversion, item and
    category repurchase).  One row per user gives all but the repurchase rates,
    which come from one pass over the purchases.
    """
    def rows(one_row: DataFrame, metrics: dict[tuple[str, str], Column]) -> DataFrame:
        listed = [
            F.struct(F.lit(stage).alias("stage"), F.lit(metric).alias("metric"), value.alias("value"))
            for (stage, metric), value in metrics.items()
        ]
        return one_row.select(F.explode(F.array(*listed)).alias("m")).select("m.*")

    per_user = log.groupBy("customer_id").agg(
        F.timestamp_diff("HOUR", F.max("event_ts"), wall_clock(as_of)).cast("bigint").alias("recency_hours"),
        F.count(F.lit(1)).alias("frequency"),
        *[F.count_if(F.col("behavior") == b).alias(b) for b in BEHAVIORS],
    )
    intent = F.col("fav") + F.col("cart")
    totals = with_segments(per_user).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(intent + F.col("buy") == 0).alias("bounced"),
        F.count_if(F.col("pv") > 0).alias("viewers"),
        F.count_if(F.col("buy") > 0).alias("buyers"),
        F.sum("frequency").alias("events"),
        F.sum("pv").alias("pv"),
        F.sum(intent).alias("intent"),
        F.sum("buy").alias("buy"),
        *[F.count_if(_tier() == tier).alias(tier) for tier in ("key", "general")],
    )
    bought = log.where(F.col("behavior") == "buy").groupingSets([["goods_id"], ["category"]], "goods_id", "category")
    counts = bought.agg(F.grouping("category").alias("is_item"), F.count(F.lit(1)).alias("n"))
    repeated = counts.agg(*[
        ratio(F.count_if((F.col("is_item") == i) & (F.col("n") > 1)), F.count_if(F.col("is_item") == i)).alias(name)
        for name, i in (("goods", 1), ("category", 0))
    ])
    return rows(totals, {
        ("acquisition", "bounce_rate"): ratio("bounced", "users"),
        ("activation", "buy_share"): ratio("buy", "events"),
        ("activation", "pv_to_intent"): ratio("intent", "pv"),
        ("retention", "key_share"): ratio("key", "users"),
        ("retention", "general_share"): ratio("general", "users"),
        ("revenue", "visitor_conversion"): ratio("buyers", "viewers"),
    }).unionByName(rows(repeated, {
        ("revenue", "goods_repurchase_rate"): F.col("goods"),
        ("revenue", "category_repurchase_rate"): F.col("category"),
    }))


# DuckDB reference SQL for the tests (see ``cleaning.over_clean_log``).  Whole
# hours are counted with ``date_sub``, which truncates like Spark's diff.
SEGMENTED_USERS = """
, rf AS (
  SELECT customer_id, date_sub('hour', max(event_ts), TIMESTAMP '2017-12-04 00:00:00') AS recency_hours,
         count(*) AS frequency
  FROM L GROUP BY customer_id)
, cuts AS (SELECT median(recency_hours) AS r_cut, median(frequency) AS f_cut FROM rf)
, seg AS (
  SELECT customer_id, recency_hours, frequency,
         CASE WHEN recency_hours < r_cut AND frequency > f_cut THEN 'key_value'
              WHEN recency_hours >= r_cut AND frequency > f_cut THEN 'key_retain'
              WHEN recency_hours < r_cut AND frequency <= f_cut THEN 'general_develop'
              ELSE 'general_winback' END AS segment
  FROM rf, cuts)
"""

RECENCY_FREQUENCY_SQL = over_clean_log(SEGMENTED_USERS + "SELECT customer_id, recency_hours, frequency FROM rf")

RECENCY_FREQUENCY_BUYS_SQL = over_clean_log("""
SELECT customer_id, date_sub('hour', max(event_ts), TIMESTAMP '2017-12-04 00:00:00') AS recency_hours,
       count(*) AS frequency
FROM L WHERE behavior = 'buy' GROUP BY customer_id
""")

RECENCY_MEDIAN_SQL = over_clean_log(SEGMENTED_USERS + "SELECT CAST(median(recency_hours) AS DOUBLE) AS recency_median FROM rf")
FREQUENCY_MEDIAN_SQL = over_clean_log(SEGMENTED_USERS + "SELECT CAST(median(frequency) AS DOUBLE) AS frequency_median FROM rf")
CUSTOMER_SEGMENTS_SQL = over_clean_log(SEGMENTED_USERS + "SELECT customer_id, segment FROM seg")
SEGMENT_COUNTS_SQL = over_clean_log(SEGMENTED_USERS + "SELECT segment, count(*) AS users FROM seg GROUP BY segment")

SEGMENT_SHARE_SQL = over_clean_log(SEGMENTED_USERS + """
, c AS (SELECT segment, CASE WHEN segment LIKE 'key%' THEN 'key' ELSE 'general' END AS tier, count(*) AS users
        FROM seg GROUP BY segment)
SELECT segment, tier, users, CAST(users AS DOUBLE) / (SELECT sum(users) FROM c) AS share,
       CAST(sum(users) OVER (PARTITION BY tier) AS DOUBLE) / (SELECT sum(users) FROM c) AS tier_share
FROM c
""")

SEGMENT_GOODS_SQL = over_clean_log(SEGMENTED_USERS + """
SELECT goods_id, count(*) AS buy_times FROM L
WHERE behavior = 'buy' AND customer_id IN (SELECT customer_id FROM seg WHERE segment = 'key_value')
GROUP BY goods_id
""")

SEGMENT_CATEGORIES_SQL = over_clean_log(SEGMENTED_USERS + """
SELECT category, count(*) AS buy_times FROM L
WHERE behavior = 'buy' AND customer_id IN (SELECT customer_id FROM seg WHERE segment = 'key_value')
GROUP BY category
""")

SEGMENT_TOP_PICKS_SQL = over_clean_log(SEGMENTED_USERS + """
, b AS (SELECT * FROM L WHERE behavior = 'buy' AND customer_id IN (SELECT customer_id FROM seg WHERE segment = 'key_value'))
, picks AS (
  SELECT 'goods' AS kind, goods_id AS id, count(*) AS buy_times FROM b GROUP BY goods_id
  UNION ALL SELECT 'category', category, count(*) FROM b GROUP BY category)
SELECT kind, id, buy_times, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY kind ORDER BY buy_times DESC, id) AS rank FROM picks)
WHERE rank <= 3
""")

SEGMENT_FUNNEL_SQL = over_clean_log(SEGMENTED_USERS + """
SELECT segment, count(DISTINCT s.customer_id) AS users,
       count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'fav') AS fav,
       count(*) FILTER (WHERE behavior = 'cart') AS cart, count(*) FILTER (WHERE behavior = 'buy') AS buy,
       count(DISTINCT s.customer_id) FILTER (WHERE behavior = 'buy') AS buy_users,
       CAST(count(DISTINCT s.customer_id) FILTER (WHERE behavior = 'buy') AS DOUBLE)
         / nullif(count(DISTINCT s.customer_id) FILTER (WHERE behavior = 'pv'), 0) AS conversion
FROM seg s JOIN L ON L.customer_id = s.customer_id GROUP BY segment
""")

SEGMENT_HOURLY_ACTIVITY_SQL = over_clean_log(SEGMENTED_USERS + """
SELECT g.segment, CAST(h.range AS INTEGER) AS event_hour,
       count(L.tsp) AS events, count(L.tsp) FILTER (WHERE L.behavior = 'buy') AS buy
FROM (SELECT DISTINCT segment FROM seg) g CROSS JOIN range(24) h
LEFT JOIN seg s ON s.segment = g.segment
LEFT JOIN L ON L.customer_id = s.customer_id AND L.event_hour = h.range
GROUP BY g.segment, h.range
""")

USER_FREQUENCY_HISTOGRAM_SQL = over_clean_log(SEGMENTED_USERS + "SELECT frequency, count(*) AS users FROM rf GROUP BY frequency")
RECENCY_HISTOGRAM_SQL = over_clean_log(SEGMENTED_USERS + "SELECT recency_hours, count(*) AS users FROM rf GROUP BY recency_hours")

GROWTH_SCORECARD_SQL = over_clean_log(SEGMENTED_USERS + """
, u AS (SELECT customer_id, bool_or(behavior IN ('fav', 'cart', 'buy')) AS engaged,
               bool_or(behavior = 'pv') AS viewed, bool_or(behavior = 'buy') AS bought FROM L GROUP BY customer_id)
, gb AS (SELECT goods_id, count(*) AS n FROM L WHERE behavior = 'buy' GROUP BY goods_id)
, cb AS (SELECT category, count(*) AS n FROM L WHERE behavior = 'buy' GROUP BY category)
SELECT 'acquisition' AS stage, 'bounce_rate' AS metric,
       (SELECT CAST(count(*) FILTER (WHERE NOT engaged) AS DOUBLE) / nullif(count(*), 0) FROM u) AS value
UNION ALL SELECT 'activation', 'buy_share',
       (SELECT CAST(count(*) FILTER (WHERE behavior = 'buy') AS DOUBLE) / nullif(count(*), 0) FROM L)
UNION ALL SELECT 'activation', 'pv_to_intent',
       (SELECT CAST(count(*) FILTER (WHERE behavior IN ('fav', 'cart')) AS DOUBLE)
               / nullif(count(*) FILTER (WHERE behavior = 'pv'), 0) FROM L)
UNION ALL SELECT 'retention', 'key_share',
       (SELECT CAST(count(*) FILTER (WHERE segment LIKE 'key%') AS DOUBLE) / nullif(count(*), 0) FROM seg)
UNION ALL SELECT 'retention', 'general_share',
       (SELECT CAST(count(*) FILTER (WHERE segment LIKE 'general%') AS DOUBLE) / nullif(count(*), 0) FROM seg)
UNION ALL SELECT 'revenue', 'visitor_conversion',
       (SELECT CAST(count(*) FILTER (WHERE bought) AS DOUBLE) / nullif(count(*) FILTER (WHERE viewed), 0) FROM u)
UNION ALL SELECT 'revenue', 'goods_repurchase_rate',
       (SELECT CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / nullif(count(*), 0) FROM gb)
UNION ALL SELECT 'revenue', 'category_repurchase_rate',
       (SELECT CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / nullif(count(*), 0) FROM cb)
""")

SEGMENT_MIGRATION_SQL = over_clean_log("""
, b AS (SELECT customer_id, date_sub('hour', max(event_ts), TIMESTAMP '2017-12-02 00:00:00') AS r, count(*) AS f
        FROM L WHERE event_ts < TIMESTAMP '2017-12-02 00:00:00' GROUP BY ALL)
, a AS (SELECT customer_id, date_sub('hour', max(event_ts), TIMESTAMP '2017-12-04 00:00:00') AS r, count(*) AS f FROM L GROUP BY ALL)
, s AS (SELECT 'b' AS state, *, median(r) OVER () AS mr, median(f) OVER () AS mf FROM b
        UNION ALL SELECT 'a', *, median(r) OVER (), median(f) OVER () FROM a)
, g AS (SELECT state, customer_id, CASE WHEN r < mr AND f > mf THEN 'key_value' WHEN f > mf THEN 'key_retain'
                                        WHEN r < mr THEN 'general_develop' ELSE 'general_winback' END AS segment FROM s)
, m AS (SELECT coalesce(x.segment, 'new') AS from_segment, y.segment AS to_segment
        FROM g y LEFT JOIN g x ON x.customer_id = y.customer_id AND x.state = 'b' WHERE y.state = 'a')
SELECT from_segment, to_segment, count(*) AS users,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY from_segment) AS share
FROM m GROUP BY from_segment, to_segment
""")
