"""Visitor and traffic queries over the full event history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.web import platform_of
from footfall.operators import audience, identity, traffic
from footfall.runtime import new_scratch_path
from footfall.sources import dataset
from footfall.storage import dashboard
from footfall.vocabulary import LOCATION_COLUMNS


def location_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily new users, visitors, page views, sessions and bounces per country, province and city."""
    return traffic.compute_daily_flow(dataset.events(spark, data_dir))


def bounce_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions and bounces (sessions with one event in the location) per country, province and city."""
    return location_flow(spark, data_dir).select(
        "event_date", *LOCATION_COLUMNS, "sn", "bounces"
    )


def period_location_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic metrics per location by week, month, quarter and year."""
    return traffic.compute_period_flow(dataset.events(spark, data_dir))


def daily_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count site-wide unique visitors per day, which cannot be summed from per-location counts."""
    return audience.count_visitors(
        dataset.events(spark, data_dir), ["event_date"], name="uv_count"
    )


def daily_uv_export(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export daily unique visitors to the dashboard JSON file at `path` and read the result back."""
    path = path or f"{new_scratch_path(spark, 'dashboard')}/daily_uv.json"
    dashboard.export_daily_visitors(daily_uv(spark, data_dir), path)
    return dashboard.read_daily_visitors(spark, path)


def first_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each visitor's first visit from the event history, even if the first-visit beacon was lost."""
    return audience.first_visits(dataset.events(spark, data_dir))


def classify_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each event as `ios`, `android`, `pc` or `other` based on its user agent."""
    return dataset.events(spark, data_dir).select(
        "uid", "access_time", "en", platform_of("b_usa").alias("platform")
    )


def device_uv_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors and page views by browser, operating system and screen size, with all subtotals."""
    return audience.device_cube(dataset.events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, rolling 7-day and rolling 30-day active visitors for each day."""
    return audience.rolling_visitors(dataset.events(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention rates for each weekly cohort of first-time visitors."""
    return audience.weekly_retention(dataset.events(spark, data_dir))


def new_and_returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily visitors into new, retained and reactivated."""
    return audience.visitor_lifecycle(dataset.events(spark, data_dir))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visitors per province and flag spikes relative to the preceding week."""
    return audience.detect_visitor_spikes(dataset.events(spark, data_dir))


def visitor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per visitor: activity, purchases, latest province and favourite category."""
    return audience.build_visitor_profiles(
        dataset.events(spark, data_dir), dataset.goods(spark, data_dir)
    )


def crawler_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client IP addresses with at least 20 page views in one minute."""
    return audience.detect_crawler_ips(dataset.events(spark, data_dir))


def visitor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitor cookies into connected components linked by shared sessions and IP addresses."""
    return identity.cluster_visitors(dataset.events(spark, data_dir))
