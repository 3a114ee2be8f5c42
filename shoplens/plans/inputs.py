"""Locating the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.cleaning import clean_log, keep_window
from shoplens.operators.orders import clean_orders
from shoplens.schema import CLEAN_COLUMNS, DEFAULT_PERIOD, Period
from shoplens.sources.log import read_log
from shoplens.sources.tables import read_table

CLEAN_LOG_SETTING = "spark.shoplens.clean.log"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw behavior log as stored."""
    return read_log(spark, table_path(data_dir, "behavior_log"))


def clean(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The clean log of a data folder.

    With ``spark.shoplens.clean.log`` set to the path of a table that ``load_clean_log``
    published, its rows are read.  Otherwise the raw log is cleaned in each query.
    """
    published = spark.conf.get(CLEAN_LOG_SETTING, None)
    if published:
        source = read_table(spark, f"{published}_audit").first()
        if source["data_dir"] != data_dir.rstrip("/") or source["tz"] != period.tz or not source["start"] <= period.start <= period.end <= source["end"]:
            raise ValueError(f"{published} holds {source['data_dir']} from {source['start']} to {source['end']} ({source['tz']}), not {data_dir} in {period}")
        return keep_window(read_table(spark, published), period).select(*CLEAN_COLUMNS)
    return clean_log(raw_log(spark, data_dir), period)


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of extract files."""
    return spark.read.parquet(table_path(data_dir, "behavior_lines")).select("source_file", "line_no", "line")


def feed_session(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` in which a message may repeat a JSON key; the last one counts."""
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if own.conf.isModifiable(name):
            own.conf.set(name, value)
    own.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return own


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The behavior feed dump, read as a bounded table."""
    return feed_session(spark).read.parquet(table_path(data_dir, "behavior_feed")).select(
        "feed_partition", "feed_offset", "arrival_ts", "msg_key", "payload"
    )


def orders(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The clean, paid order lines of a data folder."""
    return clean_orders(spark.read.parquet(table_path(data_dir, "order_lines")), period)
