"""Stream jobs over a data folder's feed dump, run to completion.

Each job processes every message available now and stops; run again later
and it resumes from its checkpoint, so nothing is lost or counted twice.
Progress lives under ``spark.checkpoint.dir``; tables under the output root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans.inputs import feed_session
from shoplens.plans.outputs import default_checkpoint, default_output
from shoplens.streaming.feed import (
    LIVE_AGGREGATES,
    QUARANTINE_SCHEMA,
    IngestPaths,
    events_stream,
    live_table,
    read_events,
    read_feed_stream,
    start_ingest,
    start_live_aggregate,
)

# Written as a pattern, the name stands for a single file and for a folder of files alike.
FEED_TABLE = "behavior_feed.parque[t]"


def _ingest(spark: SparkSession, data_dir: str) -> IngestPaths:
    paths = IngestPaths(
        events=default_output(spark, "feed_events", data_dir),
        quarantine=default_output(spark, "feed_quarantine", data_dir),
        checkpoint=default_checkpoint(spark, "feed_ingest", data_dir),
    )
    stream = read_feed_stream(feed_session(spark), f"{data_dir}/{FEED_TABLE}")
    for query in start_ingest(stream, paths):
        query.awaitTermination()
    return paths


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into the clean event table and return the table."""
    return read_events(spark, _ingest(spark, data_dir).events)


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed and return the invalid messages with their reasons."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(_ingest(spark, data_dir).quarantine)


def _live(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    paths = _ingest(spark, data_dir)
    agg, tables = LIVE_AGGREGATES[name], default_output(spark, f"live_{name}", data_dir)
    events = events_stream(spark, paths.events)
    start_live_aggregate(events, agg, tables, default_checkpoint(spark, f"live_{name}", data_dir)).awaitTermination()
    return live_table(spark, agg, tables)


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live(spark, data_dir, "daily_activity")


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live(spark, data_dir, "hourly_counts")


def stream_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live(spark, data_dir, "behavior_counts")


def stream_top_bought_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live(spark, data_dir, "top_bought_goods")


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live(spark, data_dir, "user_sessions")


def stream_recency_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live(spark, data_dir, "recency_frequency")


def stream_cart_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reminders of items left in the cart for four hours; ``due_reminders`` picks those to send by now."""
    return _live(spark, data_dir, "cart_reminders")
