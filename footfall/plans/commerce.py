"""Product, category, search and payment queries over the full event history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.query_string import get_parameter
from footfall.operators import attribution, baskets, commerce, conversion, parsing
from footfall.sources import dataset, goods
from footfall.storage.database import Database
from footfall.vocabulary import EVENT_KEY

SHOP_HOST = "shop.example"


def read_goods(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Read products and their categories within the allowed id range, from `database` if given, else `data_dir`."""
    return (
        goods.read_goods(spark, database)
        if database
        else dataset.goods(spark, data_dir)
    )


def attach_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join events to the product catalogue to add the category, dropping unmatched events."""
    events = dataset.events(spark, data_dir)
    goods_df = dataset.goods(spark, data_dir)
    events = commerce.join_category(events, goods_df, spread_by="access_time")
    return events.select(*EVENT_KEY, "sid", "gid", "category_id")


def active_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories with at least one event."""
    return commerce.get_active_categories(
        dataset.events(spark, data_dir), dataset.goods(spark, data_dir)
    )


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, cart additions, orders and payments per category."""
    return commerce.compute_category_funnel(
        dataset.events(spark, data_dir), dataset.goods(spark, data_dir)
    )


def ordered_goods_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sequential funnel per category: view, cart, order and payment of a product in one session."""
    return commerce.compute_ordered_funnel(
        dataset.events(spark, data_dir), dataset.goods(spark, data_dir)
    )


def top_category_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sessions by click count for each of the top 5 categories."""
    events = dataset.events(spark, data_dir)
    goods_df = dataset.goods(spark, data_dir)
    top_categories_df = commerce.get_top_categories(
        commerce.compute_category_funnel(events, goods_df)
    )
    return commerce.get_top_sessions(events, goods_df, top_categories_df)


def city_product_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cart additions per province, city and product."""
    return commerce.count_carts_by_city(dataset.events(spark, data_dir))


def province_product_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cart additions per province and product, listing the contributing cities."""
    return commerce.count_carts_by_province(dataset.events(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that visitors left in their carts for at least a day without ordering."""
    return commerce.abandoned_carts(dataset.events(spark, data_dir))


def top_search_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 search keywords per province."""
    return commerce.get_top_keywords(dataset.events(spark, data_dir))


def search_cart_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute cart additions to the keyword of the preceding search."""
    return attribution.attribute_carts_to_searches(dataset.events(spark, data_dir))


def payment_source_attribution(
    spark: SparkSession, data_dir: str, own_host: str = SHOP_HOST
) -> DataFrame:
    """Attribute daily payments to the visitor's last external referrer within a 7-day lookback window."""
    return attribution.attribute_payments_to_sources(
        dataset.events(spark, data_dir), own_host
    )


def carted_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs added to the cart together in at least two sessions, with their lift."""
    return baskets.find_co_carted_pairs(dataset.events(spark, data_dir))


def frequent_cart_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of any size from each session's cart additions, as bundle candidates."""
    return baskets.mine_frequent_itemsets(dataset.events(spark, data_dir))


def similar_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs viewed by largely the same sessions, for recommending alternatives."""
    return baskets.find_similar_products(dataset.events(spark, data_dir))


def time_to_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of visitors who order within N days per country, accounting for right-censoring."""
    return conversion.compute_first_order_curve(dataset.events(spark, data_dir))


def trial_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each A/B test arm, identified by the beacon's `trial` parameter, with the control."""
    events = parsing.decode_events(dataset.read_log_lines(spark, data_dir))
    return conversion.evaluate_ab_test(events.withColumn("arm", get_parameter("trial")))
