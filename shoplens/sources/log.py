"""Reading a behavior log with its fixed five-column schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.schema import RAW_COLUMNS, RAW_LOG_SCHEMA
from shoplens.sources.extract import parse_lines


def read_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load a behavior log.

    ``fmt="parquet"`` reads a Parquet table or file and keeps only the five
    log columns.  ``fmt="csv"`` reads headerless comma-separated files by the
    rules of ``shoplens.sources.extract``; lines that aren't five valid fields
    are left out.
    """
    if fmt == "parquet":
        return spark.read.parquet(path).select(*RAW_COLUMNS)
    if fmt == "csv":
        lines = parse_lines(spark.read.text(path).withColumnRenamed("value", "line"))
        return lines.where("reason is null").select(*RAW_COLUMNS)
    raise ValueError(f"unsupported log format: {fmt}")


def name_columns(log: DataFrame, names: dict[str, str]) -> DataFrame:
    """The five standard columns of a log that calls them otherwise.

    ``names`` maps the log's names, spelled exactly, to the standard ones.  Other columns are left out.  A mapping that
    doesn't give each standard name once is refused, and so is a log that lacks a mapped column or has it twice.
    """
    if sorted(names.values()) != sorted(RAW_COLUMNS):
        raise ValueError(f"the mapping must give each of {', '.join(RAW_COLUMNS)} once, not {', '.join(names.values())}")
    for name in names:
        if log.columns.count(name) != 1:
            raise ValueError(f"the log must have one column {name!r}, not {log.columns.count(name)}")
    # Renamed by place, since names may differ by case alone.
    by_place = log.toDF(*[names.get(column, f"other {i}") for i, column in enumerate(log.columns)])
    return by_place.select(*[by_place[field.name].cast(field.dataType).alias(field.name) for field in RAW_LOG_SCHEMA])
