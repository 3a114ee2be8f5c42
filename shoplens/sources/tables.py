"""Versioned Parquet tables: replace a table on rerun without deleting files.

A table is a folder of versions.  Each write appends a new ``version=<n>``
partition through Spark's commit protocol; readers see only the newest
version, so a rerun replaces the table's content and never adds rows twice.
Old versions stay until an operator removes them.
"""

from __future__ import annotations

import json
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_COLUMN = "version"


def output_root(spark: SparkSession) -> str:
    """Folder for published tables: ``spark.shoplens.output.dir`` or the warehouse."""
    root = spark.conf.get("spark.shoplens.output.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; streaming jobs need a shared folder")
    return root.rstrip("/")


def _ledger(path: str) -> str:
    return f"{path}_versions"


def publish_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> int:
    """Write ``df`` as the newest version of the table at ``path``.

    Returns the version number.  Rows are partitioned by ``partition_by``
    inside the version, so date filters prune files.  The version is entered
    with its schema in ``<path>_versions`` once its rows are written, so
    readers never see half a version, and a version may be empty.
    """
    version = time.time_ns() // 1_000
    (
        df.withColumn(VERSION_COLUMN, F.lit(version))
        .write.mode("append")
        .partitionBy(VERSION_COLUMN, *partition_by)
        .parquet(path)
    )
    entry = df.sparkSession.range(1).select(F.lit(version).alias(VERSION_COLUMN), F.lit(df.schema.json()).alias("schema"))
    entry.write.mode("append").parquet(_ledger(path))
    return version


def read_table(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The rows of the newest (or a given) version, without the version column."""
    versions = spark.read.schema(f"{VERSION_COLUMN} long, schema string").parquet(_ledger(path))
    if version is not None:
        versions = versions.where(F.col(VERSION_COLUMN) == version)
    entry = versions.orderBy(F.desc(VERSION_COLUMN)).first()
    if entry is None:
        raise FileNotFoundError(f"no published version under {path}")
    schema = T.StructType.fromJson(json.loads(entry["schema"]))
    df = spark.read.schema(T.StructType([*schema, T.StructField(VERSION_COLUMN, T.LongType())])).parquet(path)
    return df.where(F.col(VERSION_COLUMN) == entry[VERSION_COLUMN]).select(*schema.names)


# Live tables ---------------------------------------------------------------------------
#
# A live table is kept in slices.  Rewriting a slice adds files with a new ``written`` number and then
# an entry in ``<path>_slices``; the newest entry of each slice counts, so readers never see half a slice.

SLICE, WRITTEN = "slice", "written"
# Each slice is written by up to so many tasks.
SLICE_PARTS = 8


def write_slices(rows: DataFrame, slices: DataFrame, path: str) -> None:
    """Replace the given ``slices`` of a live table by ``rows``, whose column ``slice`` names the one each belongs to."""
    written = F.lit(time.time_ns() // 1_000).alias(WRITTEN)
    # A rebalance hint would be ignored here: streams run without adaptive execution, and each task would write a file for each slice.
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(SLICE_PARTS))
    rows.select("*", written).repartition(SLICE, part).write.mode("append").partitionBy(WRITTEN, SLICE).parquet(path)
    slices.select(SLICE, written).write.mode("append").parquet(f"{path}_slices")


def read_slices(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current rows of a live table with their ``slice``; none before its first write."""
    entries = table_or_nothing(spark, f"{path}_slices", f"{SLICE} string, {WRITTEN} long")
    newest = entries.groupBy(SLICE).agg(F.max(WRITTEN).alias(WRITTEN))
    stored = T.StructType([*schema, T.StructField(WRITTEN, T.LongType()), T.StructField(SLICE, T.StringType())])
    return table_or_nothing(spark, path, stored).join(F.broadcast(newest), [SLICE, WRITTEN]).select(*schema.names, SLICE)


def table_or_nothing(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The table at ``path``, or no rows before its first load."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
