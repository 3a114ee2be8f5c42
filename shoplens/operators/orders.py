"""Paid order lines: cleaning, buyer value with money, baskets and daily revenue.

Amounts are whole fen (1/100 yuan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import local_time, ratio, wall_clock
from shoplens.operators.cleaning import CLEAN_LOG_SQL, keep_window, window_bounds
from shoplens.operators.copurchase import shared_pairs
from shoplens.operators.timelines import with_latest
from shoplens.schema import DEFAULT_PERIOD, ORDER_COLUMNS, Period

# Measures of a buyer's value, with the flag that tells the better half of buyers.
VALUE_FLAGS = {"recency_hours": "r_high", "frequency": "f_high", "monetary": "m_high"}


def clean_orders(order_lines: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Complete, paid, in-period order lines once each, with ``amount`` and local time.

    Lines without a positive quantity, with a negative price or with an amount
    beyond 64 bits are left out.
    """
    paid = order_lines.select(*ORDER_COLUMNS).dropna().where("status = 'paid' and quantity >= 1 and unit_price >= 0")
    amount = F.try_multiply("quantity", "unit_price")
    return (
        keep_window(paid, period)
        .distinct()
        .withColumn("amount", amount)
        .where(F.col("amount").isNotNull())
        .withColumn("order_ts", local_time("tsp", period.tz, window_bounds(period)))
        .withColumn("order_date", F.to_date("order_ts"))
        .drop("status", "tsp")
    )


def buyer_value(orders: DataFrame, as_of: str = DEFAULT_PERIOD.as_of) -> DataFrame:
    """Per buyer: whole hours since the latest order, number of orders, and money spent."""
    per_order = orders.groupBy("customer_id", "order_id").agg(F.max("order_ts").alias("last_ts"), F.sum("amount").alias("amount"))
    return per_order.groupBy("customer_id").agg(
        F.timestamp_diff("HOUR", F.max("last_ts"), wall_clock(as_of)).cast("bigint").alias("recency_hours"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").alias("monetary"),
    )


def value_cuts(measures: DataFrame) -> DataFrame:
    """One row: the exact median of each measure over buyers (NULL when there are none)."""
    return measures.agg(*[F.median(name).cast("double").alias(name) for name in VALUE_FLAGS])


def with_value_flags(measures: DataFrame, cuts: dict[str, float | None]) -> DataFrame:
    """Flag buyers on the better side of each cut: more recent, more orders, more money."""
    cut = {name: F.lit(cuts[name]).cast("double") for name in VALUE_FLAGS}
    better = {
        "r_high": F.col("recency_hours") < cut["recency_hours"],
        "f_high": F.col("frequency") > cut["frequency"],
        "m_high": F.col("monetary") > cut["monetary"],
    }
    return measures.withColumns(better)


def basket_rules(orders: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Ordered item pairs that share at least ``min_baskets`` orders, with support, confidence and lift."""
    baskets = orders.select("order_id", "goods_id").distinct()
    held = baskets.groupBy("goods_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = shared_pairs(baskets, "order_id", min_baskets)
    both = F.explode(F.array(
        F.struct(F.col("goods_a").alias("antecedent"), F.col("goods_b").alias("consequent")),
        F.struct(F.col("goods_b").alias("antecedent"), F.col("goods_a").alias("consequent")),
    ))
    rules = pairs.select(both.alias("rule"), F.col("shared").alias("baskets")).select("rule.*", "baskets")
    counted = rules.join(held.select(F.col("goods_id").alias("antecedent"), F.col("n").alias("with_antecedent")), "antecedent").join(
        held.select(F.col("goods_id").alias("consequent"), F.col("n").alias("with_consequent")), "consequent"
    )
    everything = orders.agg(F.count_distinct("order_id")).scalar()
    return counted.select("antecedent", "consequent", "baskets", everything.alias("all"), "with_antecedent", "with_consequent").select(
        "antecedent",
        "consequent",
        "baskets",
        ratio("baskets", "all").alias("support"),
        ratio("baskets", "with_antecedent").alias("confidence"),
        (ratio("baskets", "with_antecedent") / ratio("with_consequent", "all")).alias("lift"),
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Per local day: orders, buyers, pieces, revenue and revenue per order."""
    return (
        orders.groupBy("order_date")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("customer_id").alias("buyers"),
            F.sum("quantity").alias("pieces"),
            F.sum("amount").alias("revenue"),
        )
        .withColumn("order_value", ratio("revenue", "orders"))
    )


# Actions on an item before it is ordered; of several at the same second, the last in this list counts.
INTEREST = ("pv", "fav", "cart")


def order_last_action(orders: DataFrame, log: DataFrame) -> DataFrame:
    """Every order line with what its buyer last did with the item at or before the order, and how long before."""
    strength = F.array_position(F.array(*map(F.lit, INTEREST)), F.col("behavior"))
    actions = log.where(F.col("behavior").isin(*INTEREST)).groupBy("customer_id", "goods_id", F.col("event_ts").alias("order_ts")).agg(
        F.max_by("behavior", strength).alias("behavior")
    )
    found = with_latest(orders, actions.withColumn("at", F.col("order_ts")), ("customer_id", "goods_id"), "order_ts")
    return found.select(
        "order_id", "line_no", "customer_id", "goods_id", "quantity", "unit_price", "amount", "order_ts",
        F.col("latest.behavior").alias("last_behavior"),
        F.col("latest.at").alias("last_action_ts"),
        F.timestamp_diff("SECOND", F.col("latest.at"), F.col("order_ts")).alias("wait_seconds"),
    )


def price_periods(orders: DataFrame) -> DataFrame:
    """Per item, the periods during which its price held; the latest has no end."""
    item = Window.partitionBy("goods_id").orderBy("order_ts")
    prices = orders.groupBy("goods_id", "order_ts").agg(F.min("unit_price").alias("unit_price"))
    changes = prices.withColumn("same", F.lag("unit_price").over(item) == F.col("unit_price")).where("same is not true")
    return changes.select("goods_id", F.col("order_ts").alias("valid_from"), F.lead("order_ts").over(item).alias("valid_to"), "unit_price")


def price_history(orders: DataFrame, log: DataFrame) -> DataFrame:
    """Each item's prices with the orders and views that came while they held."""
    periods = price_periods(orders)
    starts = periods.select("goods_id", F.col("valid_from").alias("at"), "valid_from")
    placed = lambda rows: with_latest(rows, starts, ("goods_id",), "at").select("*", "latest.valid_from").where("valid_from is not null")
    ordered = placed(orders.select("goods_id", F.col("order_ts").alias("at"), "order_id").distinct())
    ordered = ordered.groupBy("goods_id", "valid_from").agg(F.count_distinct("order_id").alias("orders"))
    # Views of the same second travel as one row.
    views = log.where(F.col("behavior") == "pv").groupBy("goods_id", F.col("event_ts").alias("at")).agg(F.count(F.lit(1)).alias("views"))
    viewed = placed(views).groupBy("goods_id", "valid_from").agg(F.sum("views").alias("views"))
    period = ["goods_id", "valid_from"]
    return periods.join(ordered, period).join(viewed, period, "left").select(
        *period, "valid_to", "unit_price", "orders", F.coalesce("views", F.lit(0)).alias("views")
    )


# DuckDB reference SQL for the tests, over an ``order_lines`` view.
CLEAN_ORDERS_SQL = """
SELECT order_id, line_no, customer_id, goods_id, quantity, unit_price,
       CAST(CAST(quantity AS HUGEINT) * unit_price AS BIGINT) AS amount,
       make_timestamp(tsp * 1000000) + INTERVAL 8 HOUR AS order_ts,
       CAST(make_timestamp(tsp * 1000000) + INTERVAL 8 HOUR AS DATE) AS order_date
FROM (SELECT DISTINCT * FROM order_lines
      WHERE order_id IS NOT NULL AND line_no IS NOT NULL AND customer_id IS NOT NULL AND goods_id IS NOT NULL
        AND status = 'paid' AND quantity >= 1 AND unit_price >= 0
        AND CAST(quantity AS HUGEINT) * unit_price <= 9223372036854775807
        AND tsp BETWEEN 1511539200 AND 1512316800)
"""


def _over_orders(body: str) -> str:
    return f"WITH O AS ({CLEAN_ORDERS_SQL})\n{body}"


RFM_VALUE_SQL = _over_orders("""
, m AS (SELECT customer_id, date_sub('hour', max(order_ts), TIMESTAMP '2017-12-04 00:00:00') AS recency_hours,
               count(DISTINCT order_id) AS frequency, CAST(sum(amount) AS BIGINT) AS monetary
        FROM O GROUP BY customer_id)
SELECT *, recency_hours < (SELECT median(recency_hours) FROM m) AS r_high,
       frequency > (SELECT median(frequency) FROM m) AS f_high, monetary > (SELECT median(monetary) FROM m) AS m_high
FROM m
""")

BASKET_RULES_SQL = _over_orders("""
, b AS (SELECT DISTINCT order_id, goods_id FROM O)
, n AS (SELECT goods_id, count(*) AS held FROM b GROUP BY goods_id)
, p AS (SELECT x.goods_id AS antecedent, y.goods_id AS consequent, count(*) AS baskets
        FROM b x JOIN b y ON x.order_id = y.order_id AND x.goods_id <> y.goods_id GROUP BY ALL HAVING count(*) >= 2)
, t AS (SELECT CAST(count(DISTINCT order_id) AS DOUBLE) AS everything FROM b)
SELECT antecedent, consequent, baskets, baskets / everything AS support,
       CAST(baskets AS DOUBLE) / l.held AS confidence, CAST(baskets AS DOUBLE) / l.held / (r.held / everything) AS lift
FROM p, t, n l, n r WHERE l.goods_id = antecedent AND r.goods_id = consequent
""")

DAILY_REVENUE_SQL = _over_orders("""
SELECT order_date, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers,
       CAST(sum(quantity) AS BIGINT) AS pieces, CAST(sum(amount) AS BIGINT) AS revenue,
       CAST(sum(amount) AS DOUBLE) / count(DISTINCT order_id) AS order_value
FROM O GROUP BY order_date
""")

_WITH_LOG = f", L AS ({CLEAN_LOG_SQL})"

ORDER_LAST_ACTION_SQL = _over_orders(_WITH_LOG + """
, r AS (SELECT O.*, behavior, event_ts, row_number() OVER (
            PARTITION BY O.customer_id, O.goods_id, order_id, line_no, quantity, unit_price, order_ts
            ORDER BY event_ts DESC NULLS LAST, list_position(['cart', 'fav', 'pv'], behavior)) AS place
        FROM O LEFT JOIN L ON L.customer_id = O.customer_id AND L.goods_id = O.goods_id AND event_ts <= order_ts AND behavior <> 'buy')
SELECT order_id, line_no, customer_id, goods_id, quantity, unit_price, amount, order_ts, behavior AS last_behavior,
       event_ts AS last_action_ts, date_diff('second', event_ts, order_ts) AS wait_seconds
FROM r WHERE place = 1
""")

PRICE_HISTORY_SQL = _over_orders(_WITH_LOG + """
, p AS (SELECT goods_id, order_ts, min(unit_price) AS unit_price FROM O GROUP BY goods_id, order_ts)
, c AS (SELECT *, lag(unit_price) OVER (PARTITION BY goods_id ORDER BY order_ts) AS before FROM p)
, h AS (SELECT goods_id, order_ts AS valid_from, lead(order_ts) OVER (PARTITION BY goods_id ORDER BY order_ts) AS valid_to, unit_price
        FROM c WHERE before IS DISTINCT FROM unit_price)
, ordered AS (SELECT h.goods_id, valid_from, count(DISTINCT order_id) AS orders FROM h JOIN O ON O.goods_id = h.goods_id
        AND order_ts >= valid_from AND (valid_to IS NULL OR order_ts < valid_to) GROUP BY ALL)
, v AS (SELECT h.goods_id, valid_from, count(*) AS views FROM h JOIN L ON L.goods_id = h.goods_id AND behavior = 'pv'
        AND event_ts >= valid_from AND (valid_to IS NULL OR event_ts < valid_to) GROUP BY ALL)
SELECT goods_id, valid_from, valid_to, unit_price, orders, coalesce(views, 0) AS views
FROM h JOIN ordered USING (goods_id, valid_from) LEFT JOIN v USING (goods_id, valid_from)
""")
