"""Parsing and validating behavior feed messages.

Payloads are parsed once into Spark's variant type.  A numeric field is
valid when it is a JSON integer (no fraction or exponent) within 64 bits, or
a JSON string of decimal digits; the behavior must be a JSON string that
normalizes to a known code.  The same expressions serve batch reads and
streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import is_behavior, normalize_behavior, with_local_time
from shoplens.functions.parsing import UNSIGNED_DIGITS, strict_bigint, with_once
from shoplens.schema import DEFAULT_PERIOD, RAW_COLUMNS, Period


def _json_id(v: Column, field: str) -> Column:
    """A JSON integer or digit string at ``$.field`` as bigint, else NULL."""
    node = F.try_variant_get(v, f"$.{field}", "variant")
    kind = F.schema_of_variant(node)
    as_text = F.try_variant_get(v, f"$.{field}", "string")
    return (
        F.when(kind == "BIGINT", F.try_variant_get(v, f"$.{field}", "bigint"))
        .when(kind == "STRING", strict_bigint(as_text, UNSIGNED_DIGITS))
    )


def _json_behavior(v: Column) -> Column:
    node = F.try_variant_get(v, "$.behavior", "variant")
    text = F.try_variant_get(v, "$.behavior", "string")
    return F.when(F.schema_of_variant(node) == "STRING", normalize_behavior(text))


def parse_feed(feed: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Feed rows with the five typed fields and ``reason`` (NULL when valid).

    Reasons: ``no_payload``, ``bad_json``, ``bad_customer_id``,
    ``bad_goods_id``, ``bad_category``, ``bad_behavior``, ``bad_tsp``,
    ``out_of_window``.
    """
    from shoplens.operators.cleaning import window_bounds

    lo, hi = window_bounds(period)
    # Parsed as the first of two elements, so text after the object makes the whole invalid.
    pair = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit(',"end"]')))
    df = with_once(feed, "_pair", pair)
    whole = F.try_variant_get("_pair", "$[1]", "string") == "end"
    df = with_once(df, "_v", F.when(whole, F.try_variant_get("_pair", "$[0]", "variant")))
    fields = {name: _json_behavior(F.col("_v")) if name == "behavior" else _json_id(F.col("_v"), name) for name in RAW_COLUMNS}
    df = with_once(df, "_fields", F.struct(*[field.alias(name) for name, field in fields.items()]))
    df = df.withColumns({name: F.col("_fields")[name] for name in fields})
    reason = (
        F.when(F.col("payload").isNull(), "no_payload")
        .when(F.col("_v").isNull(), "bad_json")
        .when(F.col("customer_id").isNull(), "bad_customer_id")
        .when(F.col("goods_id").isNull(), "bad_goods_id")
        .when(F.col("category").isNull(), "bad_category")
        .when(F.col("behavior").isNull() | ~is_behavior("behavior"), "bad_behavior")
        .when(F.col("tsp").isNull(), "bad_tsp")
        .when(~F.col("tsp").between(lo, hi), "out_of_window")
    )
    return df.withColumn("reason", reason).drop("_pair", "_v", "_fields")


def valid_events(parsed: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Valid messages as clean-log rows (not yet deduplicated)."""
    from shoplens.operators.cleaning import window_bounds

    rows = parsed.where(F.col("reason").isNull()).select(*RAW_COLUMNS)
    return with_local_time(rows, period.tz, within=window_bounds(period))


def invalid_messages(parsed: DataFrame) -> DataFrame:
    """Invalid messages with their position in the feed and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("feed_partition", "feed_offset", "reason")


def feed_lateness(feed: DataFrame, late_after: int = 3600, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Per feed partition: messages, invalid ones, redeliveries, late arrivals and
    the largest lateness in whole seconds."""
    parsed = parse_feed(feed, period)
    valid = F.col("reason").isNull()
    late_micros = F.when(valid, F.unix_micros(F.col("arrival_ts")) - F.col("tsp") * 1_000_000)
    per_event = (
        parsed.withColumn("late_micros", late_micros)
        .withColumn("lateness", F.floor(F.col("late_micros") / 1_000_000).cast("bigint"))
        .groupBy("feed_partition", *[F.when(valid, F.col(c)).alias(c) for c in RAW_COLUMNS], valid.alias("valid"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("late_micros") > late_after * 1_000_000).alias("late"),
            F.max("lateness").alias("max_lateness"),
        )
    )
    return (
        per_event.groupBy("feed_partition")
        .agg(
            F.sum("n").cast("bigint").alias("messages"),
            F.coalesce(F.sum(F.when(~F.col("valid"), F.col("n"))), F.lit(0)).cast("bigint").alias("invalid"),
            F.coalesce(F.sum(F.when(F.col("valid"), F.col("n") - 1)), F.lit(0)).cast("bigint").alias("redelivered"),
            F.coalesce(F.sum("late"), F.lit(0)).cast("bigint").alias("late"),
            F.max("max_lateness").alias("max_lateness_seconds"),
        )
        .orderBy("feed_partition")
    )
