"""Queries that analyse visitor navigation paths."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import navigation, page_graph, sequences
from footfall.sources import dataset

HOME_PAGE = "https://shop.example/"


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page-to-page transitions within sessions and the dwell time before each transition."""
    return navigation.compute_page_transitions(dataset.events(spark, data_dir))


def landing_and_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute landings, exits, bounces and landing-to-order conversions per page."""
    return navigation.compute_landing_exit_stats(dataset.events(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the graph of links that visitors followed."""
    return page_graph.compute_page_rank(dataset.events(spark, data_dir))


def click_distance(
    spark: SparkSession, data_dir: str, home_page: str = HOME_PAGE
) -> DataFrame:
    """Compute each page's click distance from the home page, using only links that visitors followed."""
    return page_graph.compute_click_distance(dataset.events(spark, data_dir), home_page)


def page_order_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that browsing from each page eventually leads to an order."""
    return page_graph.order_chance(dataset.events(spark, data_dir))


def frequent_event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent sequences of view, search, cart and payment events within sessions."""
    return sequences.mine_frequent_sequences(dataset.events(spark, data_dir))
