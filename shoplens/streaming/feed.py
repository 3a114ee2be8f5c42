"""Structured Streaming over the behavior feed.

Two layers, each one streaming query with one stateful operator:

1. **Ingest.**  Feed messages are parsed and validated; valid events are
   deduplicated exactly (state keyed by the five log columns, no watermark,
   so a late redelivery is still recognised) and appended to the clean event
   table through Spark's file sink, whose commit log makes the output
   exactly-once across restarts.  Invalid messages go to a quarantine table.
2. **Live tables.**  Each aggregate streams from the clean event table and keeps
   per-key totals in the state store (no watermark: late events update their
   rows instead of being dropped).  Every micro-batch merges its changed rows
   into the ``state`` table and renews the ``result`` table, both kept in slices
   of which only the touched ones are rewritten.  A replayed batch brings
   the same totals again, so restarts never double count.

At scale the state store should be RocksDB
(``spark.sql.streaming.stateStore.providerClass``), and checkpoints must be
on shared storage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import local_time, wall_clock
from shoplens.operators.cleaning import window_bounds
from shoplens.operators.products import top_k
from shoplens.operators.sessions import DEFAULT_GAP, sessions_from_blocks
from shoplens.schema import CLEAN_COLUMNS, DEFAULT_PERIOD, FEED_SCHEMA, RAW_COLUMNS, RAW_LOG_SCHEMA, Period
from shoplens.sources.feed import invalid_messages, parse_feed, valid_events
from shoplens.sources.tables import SLICE, read_slices, write_slices


# Sources -----------------------------------------------------------------------------

def read_feed_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Feed messages arriving as Parquet files in ``folder`` (a stand-in for a
    message bus source with the same five columns)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def distinct_valid_events(feed_stream: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Valid events, each distinct event once however often it was delivered."""
    events = valid_events(parse_feed(feed_stream, period), period)
    return events.dropDuplicates(list(RAW_COLUMNS))


# Ingest ------------------------------------------------------------------------------

@dataclass(frozen=True)
class IngestPaths:
    """Where ingestion writes: clean events, quarantine, and stream progress."""

    events: str
    quarantine: str
    checkpoint: str


def start_ingest(feed_stream: DataFrame, paths: IngestPaths, period: Period = DEFAULT_PERIOD, available_now: bool = True):
    """Start the two ingest queries; returns them (call ``awaitTermination``)."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    events = (
        distinct_valid_events(feed_stream, period)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("event_date")
        .option("checkpointLocation", f"{paths.checkpoint}/events")
        .trigger(**trigger)
        .start(paths.events)
    )
    rejected = (
        invalid_messages(parse_feed(feed_stream, period))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{paths.checkpoint}/quarantine")
        .trigger(**trigger)
        .start(paths.quarantine)
    )
    return [events, rejected]


EVENTS_SCHEMA = T.StructType([
    *RAW_LOG_SCHEMA,
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("event_hour", T.IntegerType()),
    T.StructField("event_date", T.DateType()),
])
QUARANTINE_SCHEMA = "feed_partition int, feed_offset long, reason string"


def read_events(spark: SparkSession, events_dir: str) -> DataFrame:
    """The clean event table written by ingestion (committed files only)."""
    return spark.read.schema(EVENTS_SCHEMA).parquet(events_dir).select(*CLEAN_COLUMNS)


def events_stream(spark: SparkSession, events_dir: str) -> DataFrame:
    """The clean event table as a stream of newly committed events."""
    return spark.readStream.schema(EVENTS_SCHEMA).parquet(events_dir)


# Live tables -----------------------------------------------------------------------

@dataclass(frozen=True)
class LiveAggregate:
    """A keyed streaming aggregate and how its rows become the result.

    ``slice`` is an SQL expression that tells which slice of the tables a row belongs to, for state and
    result alike; with ``whole`` the result needs all slices and is one slice itself.
    """

    keys: tuple[str, ...]
    aggregate: Callable[[DataFrame], DataFrame]
    result: Callable[[DataFrame], DataFrame]
    slice: str
    whole: bool = False


def merge_batch(batch: DataFrame, agg: LiveAggregate, tables_dir: str) -> None:
    """Put the changed totals of a micro-batch in the place of the stored ones and renew the results they touch."""
    spark, state_dir = batch.sparkSession, f"{tables_dir}/state"
    changed = batch.withColumn(SLICE, F.expr(agg.slice)).persist()
    try:
        slices = changed.select(SLICE).distinct()
        if slices.isEmpty():
            return
        stored = read_slices(spark, state_dir, batch.schema).join(F.broadcast(slices), SLICE, "left_semi")
        unchanged = stored.join(changed.select(*agg.keys), [*agg.keys], "left_anti")
        write_slices(unchanged.unionByName(changed), slices, state_dir)
        state = read_slices(spark, state_dir, batch.schema)
        if agg.whole:
            slices = spark.range(1).select(F.lit("all").alias(SLICE))
            result = agg.result(state.drop(SLICE)).withColumn(SLICE, F.lit("all"))
        else:
            result = agg.result(state.join(F.broadcast(slices), SLICE, "left_semi").drop(SLICE)).withColumn(SLICE, F.expr(agg.slice))
        write_slices(result, slices, f"{tables_dir}/result")
    finally:
        changed.unpersist()


def start_live_aggregate(events: DataFrame, agg: LiveAggregate, tables_dir: str, checkpoint: str, available_now: bool = True):
    """Run ``agg`` over an event stream and keep its live tables under ``tables_dir`` current."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        agg.aggregate(events)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, _: merge_batch(batch, agg, tables_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def live_table(spark: SparkSession, agg: LiveAggregate, tables_dir: str) -> DataFrame:
    """The current result of a live aggregate, one row per key."""
    no_events = spark.createDataFrame([], EVENTS_SCHEMA)
    return read_slices(spark, f"{tables_dir}/result", agg.result(agg.aggregate(no_events)).schema).drop(SLICE)


def _daily_activity_state(events: DataFrame) -> DataFrame:
    return events.groupBy("event_date", "customer_id").agg(
        F.count_if(F.col("behavior") == "pv").alias("pv"),
        F.count_if(F.col("behavior") == "buy").alias("buy"),
    )


def _daily_activity_result(rows: DataFrame) -> DataFrame:
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("uv"), F.sum("pv").cast("bigint").alias("pv"), F.sum("buy").cast("bigint").alias("buy")
    ).orderBy("event_date")


def _hourly_state(events: DataFrame) -> DataFrame:
    return events.groupBy("event_date", "event_hour", "behavior", "customer_id").agg(
        F.count(F.lit(1)).alias("events")
    )


def _hourly_result(rows: DataFrame) -> DataFrame:
    return rows.groupBy("event_date", "event_hour", "behavior").agg(
        F.sum("events").cast("bigint").alias("events"), F.count(F.lit(1)).alias("users")
    ).orderBy("event_date", "event_hour", "behavior")


def _behavior_state(events: DataFrame) -> DataFrame:
    return events.groupBy("behavior", "customer_id").agg(F.count(F.lit(1)).alias("events"))


def _behavior_result(rows: DataFrame) -> DataFrame:
    return rows.groupBy("behavior").agg(
        F.sum("events").cast("bigint").alias("events"), F.count(F.lit(1)).alias("users")
    ).orderBy("behavior")


def _bought_state(events: DataFrame) -> DataFrame:
    return events.where(F.col("behavior") == "buy").groupBy("goods_id").agg(F.count(F.lit(1)).alias("buy_times"))


def _bought_result(rows: DataFrame, k: int = 20) -> DataFrame:
    return top_k(rows, "goods_id", "buy_times", k).select("goods_id", "buy_times", "rank")


def _sessions_state(events: DataFrame, gap: int = DEFAULT_GAP) -> DataFrame:
    block = F.floor(F.col("tsp") / F.lit(gap)).cast("bigint")
    return events.groupBy("customer_id", block.alias("block")).agg(
        F.min("tsp").alias("first_tsp"),
        F.max("tsp").alias("last_tsp"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("behavior") == "pv").alias("pv"),
        F.count_if(F.col("behavior") == "buy").alias("buy"),
    )


def _sessions_result(rows: DataFrame, gap: int = DEFAULT_GAP, tz: str = DEFAULT_PERIOD.tz) -> DataFrame:
    return sessions_from_blocks(rows, gap, tz)


def _rf_state(events: DataFrame) -> DataFrame:
    return events.groupBy("customer_id").agg(
        F.max("tsp").alias("last_tsp"), F.count(F.lit(1)).alias("frequency")
    )


def _rf_result(rows: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    last_ts = local_time("last_tsp", period.tz)
    return rows.select(
        "customer_id",
        F.timestamp_diff("HOUR", last_ts, wall_clock(period.as_of)).cast("bigint").alias("recency_hours"),
        F.col("frequency").cast("bigint").alias("frequency"),
        last_ts.alias("last_ts"),
    )


# A reminder is due this many seconds after an item was left in the cart.
REMIND_AFTER = 4 * 3600


def _carts_state(events: DataFrame) -> DataFrame:
    times = lambda behavior: F.collect_set(F.when(F.col("behavior") == behavior, F.col("tsp")))
    return events.where(F.col("behavior").isin("cart", "buy")).groupBy("customer_id", "goods_id").agg(times("cart").alias("carts"), times("buy").alias("buys"))


def _reminders(rows: DataFrame, wait: int = REMIND_AFTER, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Items that stay in the cart for ``wait`` seconds without a purchase or another cart event, if that is within the period."""
    # A cart event is settled by whatever comes first at or after it: the next cart event or a purchase.
    moments = F.array_sort(F.concat(
        F.transform("carts", lambda t: F.struct(t.alias("tsp"), F.lit(0).alias("buy"))), F.transform("buys", lambda t: F.struct(t.alias("tsp"), F.lit(1).alias("buy")))
    ))
    steps = F.transform(moments, lambda m, i: F.struct(m["tsp"].alias("tsp"), m["buy"].alias("buy"), F.get("moments", i + 1)["tsp"].alias("next")))
    left = rows.withColumn("moments", moments).select("customer_id", "goods_id", F.explode(steps).alias("m")).where("m.buy = 0")
    due = F.col("m.tsp") + wait
    waiting = left.where((due <= window_bounds(period)[1]) & (F.col("m.next").isNull() | (F.col("m.next") > due)))
    return waiting.select("customer_id", "goods_id", local_time("m.tsp", period.tz).alias("cart_ts"), local_time(due, period.tz).alias("remind_ts"))


def due_reminders(reminders: DataFrame, now: str) -> DataFrame:
    """Reminders to send at the wall-clock time ``now``; those due later may still be withdrawn by a purchase."""
    return reminders.where(F.col("remind_ts") <= wall_clock(now))


_BY_DAY = "string(event_date)"
# Users are spread over so many slices.
_BY_USER = "string(pmod(hash(customer_id), 64))"

LIVE_AGGREGATES = {
    "daily_activity": LiveAggregate(("event_date", "customer_id"), _daily_activity_state, _daily_activity_result, _BY_DAY),
    "hourly_counts": LiveAggregate(("event_date", "event_hour", "behavior", "customer_id"), _hourly_state, _hourly_result, _BY_DAY),
    "behavior_counts": LiveAggregate(("behavior", "customer_id"), _behavior_state, _behavior_result, "behavior"),
    "top_bought_goods": LiveAggregate(("goods_id",), _bought_state, _bought_result, "string(pmod(hash(goods_id), 64))", whole=True),
    "user_sessions": LiveAggregate(("customer_id", "block"), _sessions_state, _sessions_result, _BY_USER),
    "recency_frequency": LiveAggregate(("customer_id",), _rf_state, _rf_result, _BY_USER),
    "cart_reminders": LiveAggregate(("customer_id", "goods_id"), _carts_state, _reminders, _BY_USER),
}
