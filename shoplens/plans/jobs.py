"""Jobs that publish tables, import files, or need more than one report.

Published tables are versioned (see ``shoplens.sources.tables``): a rerun
writes a new version and readers see only the newest one.
"""

from __future__ import annotations

import time
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import wall_clock
from shoplens.operators import campaigns, clustering, cleaning, cohorts, copurchase, propensity, recommend, sampling, sequences, sessions, value, visitors
from shoplens.operators import orders as order_reports
from shoplens.plans.inputs import clean, feed, lines, orders, raw_log
from shoplens.plans.outputs import default_output
from shoplens.schema import CLEAN_COLUMNS, DEFAULT_PERIOD, Period
from shoplens.sources import extract
from shoplens.sources.feed import feed_lateness as feed_health
from shoplens.sources.feed import parse_feed, valid_events
from shoplens.sources.tables import publish_table, read_table, table_or_nothing


# The clean log ------------------------------------------------------------------

def read_clean_table(spark: SparkSession, table_dir: str, version: int | None = None) -> DataFrame:
    """A published clean log with its columns in canonical order and types."""
    return read_table(spark, table_dir, version).select(*CLEAN_COLUMNS)


def load_clean_log(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Clean the raw log, publish it partitioned by ``event_date``, and return it.

    Before cleaning, the repeated rows and the non-NULL values per column are
    counted and published beside the table (``<table_dir>_audit``), with the source and period.  After
    writing, the table's time range is checked against the period.
    """
    table_dir = table_dir or default_output(spark, "clean_log", data_dir)
    raw = raw_log(spark, data_dir)
    dups = cleaning.find_duplicates(raw).agg(
        F.count(F.lit(1)).alias("duplicate_groups"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("removable_copies"),
    )
    counts = cleaning.non_null_counts(raw)
    audit = counts.select(
        *counts.columns,
        dups.select("duplicate_groups").scalar().alias("duplicate_groups"),
        dups.select("removable_copies").scalar().alias("removable_copies"),
        *[F.lit(text).alias(name) for name, text in {"data_dir": data_dir.rstrip("/"), "tz": period.tz, "start": period.start, "end": period.end}.items()],
    )
    publish_table(audit, f"{table_dir}_audit")
    version = publish_table(cleaning.clean_log(raw, period), table_dir, ("event_date",))
    table = read_clean_table(spark, table_dir, version)
    lo, hi = period.start, period.end
    bounds = cleaning.time_bounds(table).first()
    for ts in (bounds["min_ts"], bounds["max_ts"]):
        if ts is not None and not (str(lo) <= ts.strftime("%Y-%m-%d %H:%M:%S") <= str(hi)):
            raise ValueError(f"published clean log has event_ts {ts} outside {lo} .. {hi}")
    return table


# Customer value tables ------------------------------------------------------------

def publish_rfm_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish recency-frequency, segment and cut tables; return users with segments.

    The per-user table is checkpointed once, the two exact medians are read
    as one small row and recorded, and segments use those literal cuts.
    """
    out_dir = out_dir or default_output(spark, "rfm", data_dir)
    rf = value.recency_frequency(clean(spark, data_dir, period), period.as_of).checkpoint()
    cuts = rf.agg(
        F.median("recency_hours").cast("double").alias("r_cut"),
        F.median("frequency").cast("double").alias("f_cut"),
        F.count(F.lit(1)).alias("users"),
    )
    row = cuts.first()
    publish_table(cuts.withColumn("as_of", F.lit(period.as_of)), f"{out_dir}/cuts")
    segs = value.with_segments(rf, row["r_cut"], row["f_cut"]) if row["users"] else rf.withColumn(
        "segment", F.lit(None).cast("string")
    )
    publish_table(rf.select("customer_id", "recency_hours", "frequency"), f"{out_dir}/recency_frequency")
    publish_table(segs.select("customer_id", "segment"), f"{out_dir}/segments")
    return segs.select("customer_id", "recency_hours", "frequency", "segment")


# Orders -----------------------------------------------------------------------------

def load_clean_orders(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Publish the clean, paid order lines partitioned by ``order_date``, and return them."""
    table_dir = table_dir or default_output(spark, "clean_orders", data_dir)
    return read_table(spark, table_dir, publish_table(orders(spark, data_dir), table_dir, ("order_date",)))


def publish_rfm_value(spark: SparkSession, data_dir: str, out_dir: str | None = None, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Publish each buyer's recency, frequency and spending with their value flags.

    The three medians behind the flags are published beside the ``profile`` as ``cuts``.
    """
    out_dir = out_dir or default_output(spark, "rfm_value", data_dir)
    measures = order_reports.buyer_value(orders(spark, data_dir, period), period.as_of).checkpoint()
    cuts = order_reports.value_cuts(measures)
    publish_table(cuts.withColumn("as_of", F.lit(period.as_of)), f"{out_dir}/cuts")
    profile = order_reports.with_value_flags(measures, cuts.first().asDict())
    return read_table(spark, f"{out_dir}/profile", publish_table(profile, f"{out_dir}/profile"))


def publish_price_history(spark: SparkSession, data_dir: str, table_dir: str | None = None, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Publish each item's price periods with their orders and views, and return them.

    A run with newer orders publishes a history in which open periods are closed and new ones added.
    """
    table_dir = table_dir or default_output(spark, "price_history", data_dir)
    history = order_reports.price_history(orders(spark, data_dir, period), clean(spark, data_dir, period))
    return read_table(spark, table_dir, publish_table(history, table_dir))


def similar_user_picks(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 20) -> DataFrame:
    """Publish items suggested by similar buyers' orders, and return them.

    Run ``current`` learns from all orders; run ``backtest`` withholds each buyer's latest item, and
    ``accuracy`` tells how many of these it suggests.
    """
    out_dir = out_dir or default_output(spark, "similar_user_picks", data_dir)
    owned = recommend.latest_purchases(orders(spark, data_dir)).checkpoint()
    pair = ["customer_id", "goods_id"]
    learned = {"backtest": owned.where("not latest").select(*pair), "current": owned.select(*pair)}
    runs = [recommend.similar_user_picks(rows, k).select(F.lit(run).alias("run"), "customer_id", "rank", "goods_id") for run, rows in learned.items()]
    picks = read_table(spark, f"{out_dir}/picks", publish_table(runs[0].unionByName(runs[1]), f"{out_dir}/picks"))
    suggested = picks.where("run = 'backtest'").select(*pair, F.lit(True).alias("hit"))
    accuracy = owned.where("latest").join(suggested, pair, "left").agg(F.count("hit").alias("hits"), F.count(F.lit(1)).alias("withheld"))
    publish_table(accuracy, f"{out_dir}/accuracy")
    return picks


# Campaigns and visitors ---------------------------------------------------------------

def publish_campaign_list(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the ``contacts`` of each category's campaign and how many there are, and return the contacts."""
    out_dir = out_dir or default_output(spark, "campaign_list", data_dir)
    log = clean(spark, data_dir)
    found = campaigns.campaign_list(log, value.customer_segments(value.recency_frequency(log, DEFAULT_PERIOD.as_of)))
    contacts = read_table(spark, f"{out_dir}/contacts", publish_table(found, f"{out_dir}/contacts"))
    publish_table(campaigns.listed_users(contacts), f"{out_dir}/listed_users")
    return contacts


def stored_summaries(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest visitor summary of each day."""
    stored = table_or_nothing(spark, table_dir, f"{visitors.SUMMARY}, written long")
    newest = stored.groupBy("event_date").agg(F.max("written").alias("written"))
    return stored.join(F.broadcast(newest), ["event_date", "written"]).drop("written")


def visitor_ranges(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Visitors and buyers of every range of days, answered from stored daily summaries.

    Only days that are new or have gained events since are read and summarised.
    """
    table_dir = table_dir or default_output(spark, "visitor_summaries", data_dir)
    changed = visitors.changed_days(clean(spark, data_dir), stored_summaries(spark, table_dir))
    new = visitors.daily_summaries(changed).withColumn("written", F.lit(time.time_ns() // 1_000))
    new.write.mode("append").parquet(table_dir)
    return visitors.visitor_ranges(stored_summaries(spark, table_dir))


# All sources in one log ---------------------------------------------------------------

def consolidate_clean_log(spark: SparkSession, data_dir: str, table_dir: str | None = None, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Merge the log, the extract files and the feed; publish each event once with its sources."""
    table_dir = table_dir or default_output(spark, "consolidated_log", data_dir)
    typed = extract.parse_lines(lines(spark, data_dir)).where("reason is null")
    messages = valid_events(parse_feed(feed(spark, data_dir), period), period)
    merged = cleaning.merge_sources(
        {"in_log": cleaning.enforce_contract(raw_log(spark, data_dir)), "in_lines": typed, "in_feed": messages}, period
    )
    return read_table(spark, table_dir, publish_table(merged, table_dir, ("event_date",)))


# Purchase propensity --------------------------------------------------------------------

def purchase_propensity(spark: SparkSession, data_dir: str, out_dir: str | None = None, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Score users by how likely they buy on the next day; publish scores and the backtest's accuracy."""
    out_dir = out_dir or default_output(spark, "purchase_propensity", data_dir)
    log = clean(spark, data_dir, period).checkpoint()
    scores, accuracy = propensity.next_day_scores(log, period)
    publish_table(accuracy, f"{out_dir}/accuracy")
    return read_table(spark, f"{out_dir}/scores", publish_table(scores, f"{out_dir}/scores"))


# Extract files --------------------------------------------------------------------

VALID_LINE = "source_file string, line_no long, customer_id long, goods_id long, category long, behavior string, tsp long"
REJECTED_LINE = "source_file string, line_no long, line string, reason string"
FILE_LINES = "source_file string, valid_lines long, rejected_lines long"


def import_csv_extract(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Import extract lines not loaded before; return all valid rows of the table.

    Three tables under ``table_dir`` grow: ``valid`` rows, ``rejected`` lines
    with a reason, and ``files`` with the line counts of each load.  Lines are
    known by file and number, so a rerun adds nothing, and a file that has
    grown adds its new lines.
    """
    table_dir = table_dir or default_output(spark, "csv_extract", data_dir)
    known = imported_rows(spark, table_dir).select("source_file", "line_no").unionByName(
        quarantined_lines(spark, table_dir).select("source_file", "line_no")
    )
    incoming = lines(spark, data_dir).join(known, ["source_file", "line_no"], "left_anti")
    parsed = extract.parse_lines(incoming).checkpoint()
    counts = parsed.groupBy("source_file").agg(
        F.count_if(F.col("reason").isNull()).alias("valid_lines"), F.count_if(F.col("reason").isNotNull()).alias("rejected_lines")
    )
    extract.rejected_rows(parsed).write.mode("append").parquet(f"{table_dir}/rejected")
    extract.valid_rows(parsed).write.mode("append").parquet(f"{table_dir}/valid")
    counts.write.mode("append").parquet(f"{table_dir}/files")
    return imported_rows(spark, table_dir)


def imported_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Valid imported rows with the raw log's five columns and their origin."""
    return table_or_nothing(spark, f"{table_dir}/valid", VALID_LINE)


def quarantined_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rejected imported lines with their reason."""
    return table_or_nothing(spark, f"{table_dir}/rejected", REJECTED_LINE)


def imported_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Valid and rejected lines loaded from each file so far."""
    loads = table_or_nothing(spark, f"{table_dir}/files", FILE_LINES)
    return loads.groupBy("source_file").agg(F.sum("valid_lines").alias("valid_lines"), F.sum("rejected_lines").alias("rejected_lines"))


def csv_import_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract file: lines, valid, rejected and empty lines."""
    return extract.import_audit(lines(spark, data_dir))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed partition: volume, invalid messages, redeliveries and lateness."""
    return feed_health(feed(spark, data_dir))


# Reports that combine several steps --------------------------------------------------

def sample_user_subset(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    return sampling.sample_users(clean(spark, data_dir), fraction)


def split_working_subsets(spark: SparkSession, data_dir: str, table_dir: str | None = None, n: int = 200_000) -> DataFrame:
    """Publish the clean log in subsets of ``n`` rows by user and time, each in a folder of its own, and return it."""
    table_dir = table_dir or default_output(spark, "working_subsets", data_dir)
    return read_table(spark, table_dir, publish_table(sampling.working_subsets(clean(spark, data_dir), n), table_dir, ("subset",)))


def segment_migration(spark: SparkSession, data_dir: str, before: str = "2017-12-02 00:00:00") -> DataFrame:
    """How users moved between segments from the time ``before`` to the end of the period."""
    log = clean(spark, data_dir)
    earlier = log.where(F.col("event_ts") < wall_clock(before))
    states = [value.customer_segments(value.recency_frequency(rows, as_of)) for rows, as_of in ((earlier, before), (log, DEFAULT_PERIOD.as_of))]
    return value.segment_migration(*states)


def daily_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.daily_new_users(clean(spark, data_dir))


def daily_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.daily_retention_cohorts(clean(spark, data_dir))


def user_behavior_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.user_behavior_profile(clean(spark, data_dir))


def ordered_item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.ordered_item_funnel(clean(spark, data_dir))


def view_to_buy_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.view_to_buy_latency(clean(spark, data_dir), DEFAULT_PERIOD.tz)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.user_sessions(clean(spark, data_dir))


def session_bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_bounce_rate(clean(spark, data_dir))


def goods_co_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return copurchase.goods_co_purchase(clean(spark, data_dir))


def rf_kmeans_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    rf = value.recency_frequency(clean(spark, data_dir), DEFAULT_PERIOD.as_of)
    return clustering.rf_kmeans(rf, k)


# Sharing results ----------------------------------------------------------------------

def _report_builders():
    """Reports written by ``export_report``, each a function of the clean log."""
    from shoplens.operators import funnel, journeys, patterns, products, traffic

    as_of = DEFAULT_PERIOD.as_of
    # Several reports start from these tables, so each is computed once for a log.
    recency = cache(lambda log: value.recency_frequency(log, as_of).checkpoint())
    segments = cache(lambda log: value.customer_segments(recency(log)).checkpoint())
    bought = cache(lambda log, key: products.buy_counts(log, key).checkpoint())
    return {
        "log_overview": traffic.overview,
        "views_per_visitor": traffic.views_per_visitor,
        "bounce_rate": traffic.bounce_rate,
        "purchases_per_user": traffic.purchases_per_user,
        "behavior_share": funnel.behavior_share,
        "event_funnel": funnel.event_funnel,
        "behavior_users": funnel.behavior_users,
        "visitor_conversion": funnel.visitor_conversion,
        "daily_activity": patterns.daily_activity,
        "behavior_counts": funnel.behavior_counts,
        "daily_conversion": patterns.daily_conversion,
        "hourly_view_pivot": patterns.hourly_pivot,
        "daily_change": patterns.daily_change,
        "hourly_activity": patterns.hourly_activity,
        "peak_hours": patterns.peak_hours,
        "goods_buy_histogram": lambda log: products.buy_histogram(bought(log, "goods_id"), "goods"),
        "category_buy_histogram": lambda log: products.buy_histogram(
            bought(log, "category"), "categories"
        ),
        "popular_goods": lambda log: products.popular(bought(log, "goods_id"), 5),
        "popular_categories": lambda log: products.popular(bought(log, "category"), 60),
        "top_viewed_goods": lambda log: products.top_goods(log, "pv"),
        "top_carted_goods": lambda log: products.top_goods(log, "cart"),
        "top_favorited_goods": lambda log: products.top_goods(log, "fav"),
        "top_bought_goods": lambda log: products.top_goods(log, "buy"),
        "goods_repurchase_rate": lambda log: products.repurchase_rate(bought(log, "goods_id")),
        "category_repurchase_rate": lambda log: products.repurchase_rate(bought(log, "category")),
        "recency_median": lambda log: value.recency_median(recency(log)),
        "frequency_median": lambda log: value.frequency_median(recency(log)),
        "segment_goods": lambda log: value.segment_goods(log, segments(log)),
        "segment_categories": lambda log: value.segment_categories(log, segments(log)),
        "segment_share": lambda log: value.segment_share(segments(log)),
        "segment_top_picks": lambda log: value.segment_top_picks(
            log, segments(log)
        ),
        "growth_scorecard": lambda log: value.growth_scorecard(log, as_of),
        "goods_buy_counts": lambda log: bought(log, "goods_id"),
        "category_buy_counts": lambda log: bought(log, "category"),
        "recency_frequency": recency,
        "customer_segments": segments,
        "segment_counts": lambda log: value.segment_counts(segments(log)),
        "session_funnel": sequences.session_funnel,
        "abandoned_carts": journeys.abandoned_carts,
        "purchase_paths": journeys.purchase_paths,
        "search_effort": journeys.search_effort,
        "promotion_effect": journeys.promotion_effect,
        "category_surges": journeys.category_surges,
    }


def export_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write each report as a headered CSV folder under ``folder``; list what was written.

    The clean log is checkpointed once and every report reads it.  Each
    report gets its own folder named after it inside a new run folder, so
    earlier exports are never touched.
    """
    base = folder or default_output(spark, "report_csv", data_dir)
    run_dir = f"{base}/run-{time.time_ns() // 1_000}"
    log = clean(spark, data_dir).checkpoint()
    written = []
    for name, build in _report_builders().items():
        path = f"{run_dir}/{name}"
        build(log).write.option("header", True).csv(path)
        rows = spark.read.option("header", True).csv(path).count()
        written.append((name, path, rows))
    return spark.createDataFrame(written, "report string, path string, rows bigint")


REPORT_VIEWS = ("clean_log", "goods_buy_times", "category_buy_times", "rfm", "customer_tags")


def register_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the clean log and the four derived views for ad-hoc SQL.

    Views: ``clean_log``; ``goods_buy_times`` and ``category_buy_times``
    (purchases per item and per category); ``rfm`` (recency and frequency per
    user); ``customer_tags`` (segment per user).  Returns each view's row
    count, computed through SQL on the views themselves.
    """
    from shoplens.operators import products

    log = clean(spark, data_dir)
    rf = value.recency_frequency(log, DEFAULT_PERIOD.as_of)
    log.createOrReplaceTempView("clean_log")
    products.buy_counts(log, "goods_id").createOrReplaceTempView("goods_buy_times")
    products.buy_counts(log, "category").createOrReplaceTempView("category_buy_times")
    rf.createOrReplaceTempView("rfm")
    value.customer_segments(rf).createOrReplaceTempView("customer_tags")
    sql = " UNION ALL ".join(f"SELECT '{v}' AS view_name, count(*) AS rows FROM {v}" for v in REPORT_VIEWS)
    return spark.sql(sql)


def item_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per user, up to ``k`` unbought items from their strongest categories."""
    from shoplens.operators import recommend

    return recommend.item_recommendations(clean(spark, data_dir), k)
