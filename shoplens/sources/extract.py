"""Typing raw lines of headerless comma-separated extract files.

A line is split on every comma; it is valid when it has exactly five fields
that parse strictly.  Invalid lines are not dropped silently: each gets the
first reason that applies, so they can be kept in a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import is_behavior, normalize_behavior, strict_bigint
from shoplens.functions.parsing import with_once
from shoplens.schema import RAW_COLUMNS

# Characters removed around each field before unquoting: spaces and tabs.
_FIELD_SPACE = " \t"


def _field(fields: Column, i: int) -> Column:
    """Field ``i``: trimmed of spaces and tabs, then one pair of enclosing quotes removed."""
    text = F.btrim(F.get(fields, i), F.lit(_FIELD_SPACE))
    quoted = (F.length(text) >= 2) & text.startswith('"') & text.endswith('"')
    return F.when(quoted, F.substring(text, 2, F.length(text) - 2)).otherwise(text)


def parse_lines(lines: DataFrame) -> DataFrame:
    """All lines with their typed fields and ``reason`` (NULL for valid lines).

    Reasons: ``empty``, ``field_count``, ``bad_customer_id``, ``bad_goods_id``,
    ``bad_category``, ``bad_behavior``, ``bad_tsp``.
    """
    body = F.regexp_replace(F.regexp_replace(F.col("line"), r"^\x{FEFF}", ""), r"\r\z", "")
    df = with_once(lines, "_body", body)
    df = with_once(df, "_fields", F.split("_body", ",", -1))
    df = with_once(df, "_texts", F.array(*[_field(F.col("_fields"), i) for i in range(len(RAW_COLUMNS))]))
    text = {name: F.col("_texts")[i] for i, name in enumerate(RAW_COLUMNS)}
    typed = {name: normalize_behavior(text[name]) if name == "behavior" else strict_bigint(text[name]) for name in RAW_COLUMNS}
    df = df.withColumn("_n", F.size("_fields"))
    df = with_once(df, "_typed", F.struct(*[F.when(F.col("_n") == 5, value).alias(name) for name, value in typed.items()]))
    df = df.withColumns({name: F.col("_typed")[name] for name in RAW_COLUMNS})
    reason = (
        F.when(F.col("_body") == "", "empty")
        .when(F.col("_n") != 5, "field_count")
        .when(F.col("customer_id").isNull(), "bad_customer_id")
        .when(F.col("goods_id").isNull(), "bad_goods_id")
        .when(F.col("category").isNull(), "bad_category")
        .when(~is_behavior("behavior"), "bad_behavior")
        .when(F.col("tsp").isNull(), "bad_tsp")
    )
    return df.withColumn("reason", reason).drop("_body", "_fields", "_texts", "_n", "_typed")


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Accepted lines: ``source_file``, ``line_no`` and the five typed fields."""
    return parsed.where(F.col("reason").isNull()).select("source_file", "line_no", *RAW_COLUMNS)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their text and reason."""
    return parsed.where(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")


def import_audit(lines: DataFrame) -> DataFrame:
    """Per source file: lines, valid and rejected lines, and empty lines."""
    parsed = parse_lines(lines)
    empty = F.regexp_replace(F.col("line"), r"\r\z", "") == ""
    return (
        parsed.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("reason").isNull()).alias("valid_lines"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected_lines"),
            F.count_if(empty).alias("empty_lines"),
        )
        .orderBy("source_file")
    )
