"""Session-level queries over the event history."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import sessions
from footfall.sources import dataset


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's location, duration, depth, search keywords and products added to the cart."""
    return sessions.summarize_sessions(dataset.events(spark, data_dir))


def session_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions in each of nine duration buckets."""
    return sessions.compute_histogram(
        _load_session_spans(spark, data_dir),
        "duration_s",
        sessions.DURATION_RANGES,
        "duration_range",
    )


def session_depth_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions in each of six page-view buckets."""
    return sessions.compute_histogram(
        _load_session_spans(spark, data_dir),
        "page_views",
        sessions.DEPTH_RANGES,
        "depth_range",
    )


def sessionize(
    spark: SparkSession, data_dir: str, gap_ms: int = sessions.SESSION_GAP_MS
) -> DataFrame:
    """Assign events to sessions based on each visitor's inactivity gaps, ignoring the session cookie."""
    return sessions.sessionize(
        dataset.events(spark, data_dir).select("uid", "access_time", "en"), gap_ms
    )


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent sessions per day, for capacity planning."""
    return sessions.compute_daily_peak_concurrency(_load_session_spans(spark, data_dir))


def _load_session_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.compute_session_spans(dataset.events(spark, data_dir))
