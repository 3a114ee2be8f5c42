"""Report jobs: each reads a data folder and returns one report as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import cleaning, funnel, heavy_hitters, journeys, patterns, products, sequences, traffic, value
from shoplens.operators import orders as order_reports
from shoplens.plans.inputs import clean, orders, raw_log
from shoplens.schema import DEFAULT_PERIOD


# Audits of the raw log -------------------------------------------------------

def find_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.find_duplicates(raw_log(spark, data_dir))


def non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.non_null_counts(raw_log(spark, data_dir))


def out_of_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.out_of_window(raw_log(spark, data_dir), DEFAULT_PERIOD)


def clean_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_log_audit(raw_log(spark, data_dir), DEFAULT_PERIOD)


def log_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.time_bounds(clean(spark, data_dir))


def goods_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.goods_category_conflicts(clean(spark, data_dir))


# Traffic and funnels ----------------------------------------------------------

def log_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.overview(clean(spark, data_dir))


def approx_log_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.approx_overview(clean(spark, data_dir))


def views_per_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.views_per_visitor(clean(spark, data_dir))


def bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.bounce_rate(clean(spark, data_dir))


def purchases_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.purchases_per_user(clean(spark, data_dir))


def behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.behavior_counts(clean(spark, data_dir))


def behavior_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.behavior_share(clean(spark, data_dir))


def event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.event_funnel(clean(spark, data_dir))


def behavior_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.behavior_users(clean(spark, data_dir))


def visitor_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.visitor_conversion(clean(spark, data_dir))


# Time patterns ------------------------------------------------------------------

def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.daily_activity(clean(spark, data_dir))


def approx_daily_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.approx_daily_activity(clean(spark, data_dir))


def daily_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.daily_conversion(clean(spark, data_dir))


def daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.daily_change(clean(spark, data_dir))


def hourly_view_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.hourly_pivot(clean(spark, data_dir), "pv")


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.hourly_activity(clean(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.peak_hours(clean(spark, data_dir))


def daily_hourly_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.daily_hourly_matrix(clean(spark, data_dir))


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.daily_funnel(clean(spark, data_dir))


def daily_bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.daily_bounce_rate(clean(spark, data_dir))


# Goods and categories -----------------------------------------------------------

def goods_buy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.buy_counts(clean(spark, data_dir), "goods_id")


def goods_buy_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.buy_histogram(products.buy_counts(clean(spark, data_dir), "goods_id"), "goods")


def popular_goods(spark: SparkSession, data_dir: str, min_buys: int = 5) -> DataFrame:
    return products.popular(products.buy_counts(clean(spark, data_dir), "goods_id"), min_buys)


def goods_repurchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.repurchase_rate(products.buy_counts(clean(spark, data_dir), "goods_id"))


def category_buy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.buy_counts(clean(spark, data_dir), "category")


def category_buy_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.buy_histogram(products.buy_counts(clean(spark, data_dir), "category"), "categories")


def popular_categories(spark: SparkSession, data_dir: str, min_buys: int = 60) -> DataFrame:
    return products.popular(products.buy_counts(clean(spark, data_dir), "category"), min_buys)


def category_repurchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.repurchase_rate(products.buy_counts(clean(spark, data_dir), "category"))


def goods_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.goods_behavior_counts(clean(spark, data_dir))


def category_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.category_behavior_counts(clean(spark, data_dir))


def top_viewed_goods(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return products.top_goods(clean(spark, data_dir), "pv", k)


def top_carted_goods(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return products.top_goods(clean(spark, data_dir), "cart", k)


def top_favorited_goods(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return products.top_goods(clean(spark, data_dir), "fav", k)


def top_bought_goods(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return products.top_goods(clean(spark, data_dir), "buy", k)


def approx_top_viewed_goods(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return heavy_hitters.approx_top_goods(clean(spark, data_dir), "pv", k)


def top_goods_per_category(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return products.top_goods_per_category(clean(spark, data_dir), k)


def user_repurchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.user_repurchase_rate(clean(spark, data_dir))


# Customer value -------------------------------------------------------------------

def _rf(spark: SparkSession, data_dir: str, behaviors=None) -> DataFrame:
    return value.recency_frequency(clean(spark, data_dir), DEFAULT_PERIOD.as_of, behaviors)


def recency_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rf(spark, data_dir)


def recency_frequency_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rf(spark, data_dir, ["buy"])


def recency_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.recency_median(_rf(spark, data_dir))


def frequency_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.frequency_median(_rf(spark, data_dir))


def approx_rf_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.approx_rf_medians(_rf(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.customer_segments(_rf(spark, data_dir))


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.segment_counts(value.customer_segments(_rf(spark, data_dir)))


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.segment_share(value.customer_segments(_rf(spark, data_dir)))


def segment_goods(spark: SparkSession, data_dir: str, segment: str = "key_value") -> DataFrame:
    log = clean(spark, data_dir)
    segs = value.customer_segments(value.recency_frequency(log, DEFAULT_PERIOD.as_of))
    return value.segment_goods(log, segs, segment)


def segment_categories(spark: SparkSession, data_dir: str, segment: str = "key_value") -> DataFrame:
    log = clean(spark, data_dir)
    segs = value.customer_segments(value.recency_frequency(log, DEFAULT_PERIOD.as_of))
    return value.segment_categories(log, segs, segment)


def segment_top_picks(spark: SparkSession, data_dir: str, segment: str = "key_value", k: int = 3) -> DataFrame:
    log = clean(spark, data_dir)
    segs = value.customer_segments(value.recency_frequency(log, DEFAULT_PERIOD.as_of))
    return value.segment_top_picks(log, segs, segment, k)


def segment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    log = clean(spark, data_dir)
    segs = value.customer_segments(value.recency_frequency(log, DEFAULT_PERIOD.as_of))
    return value.segment_funnel(log, segs)


def segment_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    log = clean(spark, data_dir)
    segs = value.customer_segments(value.recency_frequency(log, DEFAULT_PERIOD.as_of))
    return value.segment_hourly_activity(log, segs)


def user_frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.frequency_histogram(_rf(spark, data_dir))


def recency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.recency_histogram(_rf(spark, data_dir))


def growth_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.growth_scorecard(clean(spark, data_dir), DEFAULT_PERIOD.as_of)


# Journeys -------------------------------------------------------------------------

def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.session_funnel(clean(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.abandoned_carts(clean(spark, data_dir), DEFAULT_PERIOD)


def purchase_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.purchase_paths(clean(spark, data_dir))


def search_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.search_effort(clean(spark, data_dir))


def promotion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.promotion_effect(clean(spark, data_dir))


def category_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.category_surges(clean(spark, data_dir))


# Orders ---------------------------------------------------------------------------

def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_reports.daily_revenue(orders(spark, data_dir))


def basket_rules(spark: SparkSession, data_dir: str, min_baskets: int = 2) -> DataFrame:
    return order_reports.basket_rules(orders(spark, data_dir), min_baskets)


def order_last_action(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_reports.order_last_action(orders(spark, data_dir), clean(spark, data_dir))
