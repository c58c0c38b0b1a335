"""ML queries over the event history. Those with a cutoff train on data before it and predict what follows."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.models import (
    anomalies,
    embeddings,
    forecast,
    keywords,
    propensity,
    recommend,
    segments,
)
from footfall.sources import dataset

CUTOFF_MS = int(datetime(2024, 12, 15, tzinfo=timezone.utc).timestamp()) * 1000
FORECAST_CUTOFF_MS = int(datetime(2024, 12, 22, tzinfo=timezone.utc).timestamp()) * 1000


def predict_session_order(
    spark: SparkSession, data_dir: str, cutoff_ms: int = CUTOFF_MS
) -> DataFrame:
    """Predict the probability that a session places an order, based on its first three events."""
    return propensity.predict_session_orders(dataset.events(spark, data_dir), cutoff_ms)


def predict_visitor_return(
    spark: SparkSession, data_dir: str, cutoff_ms: int = CUTOFF_MS
) -> DataFrame:
    """Predict the probability that a known visitor returns within two weeks."""
    return propensity.predict_visitor_returns(
        dataset.events(spark, data_dir), cutoff_ms
    )


def recommend_goods(
    spark: SparkSession, data_dir: str, cutoff_ms: int = CUTOFF_MS
) -> DataFrame:
    """Recommend the top 10 products per visitor in rank order, excluding those already interacted with."""
    training_df = dataset.events(spark, data_dir).filter(col("access_time") < cutoff_ms)
    return recommend.recommend(training_df, dataset.goods(spark, data_dir))


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitors into five segments by activity."""
    return segments.segment_visitors(dataset.events(spark, data_dir))


def forecast_hourly_uv(
    spark: SparkSession, data_dir: str, cutoff_ms: int = FORECAST_CUTOFF_MS
) -> DataFrame:
    """Forecast one week of hourly visitors per country, returning forecasts alongside actuals."""
    return forecast.forecast_hourly_visitors(dataset.events(spark, data_dir), cutoff_ms)


def classify_search_keywords(
    spark: SparkSession, data_dir: str, cutoff_ms: int = CUTOFF_MS
) -> DataFrame:
    """Predict each search's target category from its keyword, returning it alongside the actual category."""
    return keywords.classify_searches(
        dataset.events(spark, data_dir), dataset.goods(spark, data_dir), cutoff_ms
    )


def goods_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train product embeddings on the sequence of product views in each session."""
    return embeddings.fit_product_embeddings(dataset.events(spark, data_dir))


def unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each session from its event rate, navigation path and devices."""
    return anomalies.score_session_anomalies(dataset.events(spark, data_dir))
