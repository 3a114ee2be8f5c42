"""Stream ingestion and live aggregates: batching and restarts don't change results."""

import os
import random
import tempfile
from zoneinfo import ZoneInfo

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.functions import with_local_time
from shoplens.operators import  value
from shoplens.sources.tables import read_slices, write_slices
from shoplens.streaming.feed import (
    LIVE_AGGREGATES,
    EVENTS_SCHEMA,
    events_stream,
    due_reminders,
    live_table,
    read_feed_stream,
    start_ingest,
    start_live_aggregate,
)
from tests.conftest import data_dir


def _split_feed(spark, folder, parts):
    """Write the feed as ``parts`` files ordered by partition and offset."""
    feed = spark.read.parquet(f"{data_dir('sf0.01')}/behavior_feed.parquet")
    chunk = F.ntile(parts).over(Window.orderBy("feed_partition", "feed_offset"))
    tagged = feed.withColumn("part", chunk)
    for i in range(1, parts + 1):
        tagged.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(f"{folder}/in/{i:03d}")
    return feed


def _run(spark, root, glob_dirs, paths):
    stream = read_feed_stream(spark, glob_dirs, max_files_per_trigger=1)
    for q in start_ingest(stream, paths):
        q.awaitTermination()


def _events(spark, rows, folder):
    """Made-up events as clean event files."""
    table = spark.createDataFrame(rows, "customer_id long, goods_id long, category long, behavior string, tsp long")
    with_local_time(table, "Asia/Shanghai").select(*EVENTS_SCHEMA.names).coalesce(1).write.mode("append").parquet(folder)


def _plain_reminders(rows):
    of = lambda behavior: {(c, g, t) for c, g, _, b, t in rows if b == behavior}
    carts, buys = of("cart"), of("buy")
    other = lambda c, g, t, found, least: any((c, g) == (x, y) and least <= z <= t + 14400 for x, y, z in found)
    return {(c, g, t) for c, g, t in carts if t + 14400 <= 1512316800 and not other(c, g, t, buys, t) and not other(c, g, t, carts, t + 1)}


def test_reminders_for_any_batches(spark, tmp_path):
    rng = random.Random(5)
    rows = [(rng.randrange(4), rng.randrange(3), rng.randrange(2), rng.choice(["cart", "cart", "buy", "pv"]), 1511539200 + 3600 * rng.randrange(216)) for _ in range(240)]
    rows += [(9, 1, 1, "cart", 1512316800 - 14400), (9, 2, 1, "cart", 1512316801 - 14400), (9, 3, 1, "cart", 1511539200), (9, 3, 1, "buy", 1511539200)]
    agg, folder, tables = LIVE_AGGREGATES["cart_reminders"], str(tmp_path / "events"), str(tmp_path / "live")
    rng.shuffle(rows)
    for end in (100, 101, len(rows)):
        _events(spark, rows[{100: 0, 101: 100}.get(end, 101) : end], folder)
        start_live_aggregate(events_stream(spark, folder), agg, tables, str(tmp_path / "progress")).awaitTermination()
        found = live_table(spark, agg, tables)
        seconds = lambda ts: int(ts.replace(tzinfo=ZoneInfo("Asia/Shanghai")).timestamp())
        assert {(r.customer_id, r.goods_id, seconds(r.cart_ts)) for r in found.collect()} == _plain_reminders(rows[:end])
    now = "2017-11-29 00:00:00"
    assert {seconds(r.remind_ts) <= 1511884800 for r in due_reminders(found, now).collect()} == {True}


def test_live_slices_are_kept_in_few_files(spark, tmp_path):
    rows = spark.range(0, 4000, 1, 40).withColumn("slice", F.expr("string(id % 5)"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in every stream with state
    try:
        write_slices(rows, rows.select("slice").distinct(), f"{tmp_path}/table")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(list(tmp_path.glob("table/**/*.parquet"))) <= 5 * 8
    assert read_slices(spark, f"{tmp_path}/table", rows.drop("slice").schema).count() == 4000
