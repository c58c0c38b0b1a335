"""Approximate queries that trade a small, known error for bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.visitor_sketches import VisitorSketches
from footfall.operators import estimates, sessions
from footfall.plans.workspace import create_scratch_warehouse
from footfall.sources import dataset


def approx_location_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily visitors and sessions per country, province and city."""
    return estimates.estimate_location_visitors(dataset.events(spark, data_dir))


def approx_period_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per day and province, then merge them to estimate weekly, monthly and yearly visitors."""
    sketches = VisitorSketches(create_scratch_warehouse(spark))
    sketches.add(dataset.events(spark, data_dir))
    return sketches.period_visitors()


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of session duration per day."""
    return estimates.estimate_duration_quantiles(
        sessions.compute_session_spans(dataset.events(spark, data_dir))
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the visitors, IP addresses, products and keywords that account for at least 0.5% of traffic."""
    return estimates.find_heavy_hitters(dataset.events(spark, data_dir))


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of visitors shared by each pair of categories."""
    return estimates.estimate_category_overlap(
        dataset.events(spark, data_dir), dataset.goods(spark, data_dir)
    )
