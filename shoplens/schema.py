"""Schemas, column names and the default analysis period."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The five columns of a behavior log row, in file order.
RAW_COLUMNS = ("customer_id", "goods_id", "category", "behavior", "tsp")

RAW_LOG_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("goods_id", T.LongType()),
        T.StructField("category", T.LongType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("tsp", T.LongType()),
    ]
)

# Columns added by cleaning: local wall-clock time and its parts.
TIME_COLUMNS = ("event_ts", "event_date", "event_time", "event_hour")
CLEAN_COLUMNS = RAW_COLUMNS + TIME_COLUMNS

# Item lines of orders; prices are in fen (1/100 yuan).
ORDER_COLUMNS = ("order_id", "line_no", "customer_id", "goods_id", "quantity", "unit_price", "status", "tsp")

# Raw lines of comma-separated extract files.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Messages read from the behavior feed.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_partition", T.IntegerType()),
        T.StructField("feed_offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Period:
    """The analysed period: a time zone and wall-clock bounds in that zone.

    ``start`` and ``end`` are both kept by the window filter; ``as_of`` is the
    moment recency is measured from.
    """

    tz: str = "Asia/Shanghai"
    start: str = "2017-11-25 00:00:00"
    end: str = "2017-12-04 00:00:00"
    as_of: str = "2017-12-04 00:00:00"


DEFAULT_PERIOD = Period()
