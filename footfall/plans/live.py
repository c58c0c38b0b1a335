"""Queries that run the streaming jobs over stored log lines.

Each query replays the lines in arrival order, stopping and restarting the job during the replay, and returns
the job's final stored output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit, octet_length

from footfall.plans.workspace import (
    create_day_folders,
    create_scratch_warehouse,
    create_star_schema,
)
from footfall.runtime import run_concurrently
from footfall.sources import dataset, feeds
from footfall.storage.warehouse import get_partition_values
from footfall.streaming import commerce, ingest, traffic
from footfall.streaming.replay import StreamReplay
from footfall.streaming.sessions import VisitorSessions
from footfall.streaming.tokens import TokenCounts
from footfall.vocabulary import EVENT_KEY


def stream_publish_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw lines into the traffic star schema and return the facts with their dates and locations."""
    replay, ip_rules, star_schema = run_concurrently(
        spark,
        lambda: _create_replay(spark, data_dir, deliveries=3),
        lambda: dataset.read_ip_rules(spark, data_dir),
        lambda: create_star_schema(create_scratch_warehouse(spark), data_dir),
    )
    replay.play(
        traffic.LocationFlow(create_scratch_warehouse(spark), ip_rules, star_schema)
    )
    return star_schema.read()


def stream_location_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact running daily traffic metrics per country, province and city."""
    return _replay_geo_job(spark, data_dir, traffic.LocationFlow)


def stream_closed_day_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily traffic metrics per country, finalising each day at 02:00 and quarantining late events."""
    close_policy = traffic.DayClosing(
        feeds=get_partition_values(dataset.read_log_lines(spark, data_dir), "feed")
    )
    return _replay_geo_job(spark, data_dir, traffic.CountryFlow, closing=close_policy)


def stream_daily_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact unique visitors per day for the dashboard."""
    return _create_replay(spark, data_dir).play(
        traffic.DailyVisitors(create_scratch_warehouse(spark))
    )


def stream_approx_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily visitors per country, using state that does not grow with the number of visitors."""
    return _replay_geo_job(spark, data_dir, traffic.VisitorEstimates)


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid line into a geolocated event."""
    return _replay_geo_job(spark, data_dir, ingest.LocatedEvents)


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events into an event store, deduplicating resent and redelivered lines."""
    events = _create_replay(spark, data_dir).play(
        ingest.ContinuousIngest(create_scratch_warehouse(spark))
    )
    return events.select(*EVENT_KEY, "event_date", "ip", "sid", "kw", "gid")


def stream_archive_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the union of all log feeds in daily partitions and return archive statistics per day and feed."""
    archive_df = _create_replay(spark, data_dir, by_feed=True).play(
        ingest.LogArchive(create_scratch_warehouse(spark))
    )
    return archive_df.groupBy("log_day", "feed").agg(
        count("*").alias("row_count"),
        count_distinct("line_id").alias("distinct_lines"),
        F.max("line_id").alias("last_line_id"),
        F.sum(coalesce(octet_length("line"), lit(0))).alias("line_bytes"),
    )


def union_log_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each log feed as a separate stream and union them, keeping duplicates."""
    return _create_replay(spark, data_dir, by_feed=True).play(
        ingest.LineSink(create_scratch_warehouse(spark))
    )


def read_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw lines from a directory of text files written by web servers."""
    log_root, _ = create_day_folders(spark, data_dir)
    sink = ingest.LineSink(create_scratch_warehouse(spark))
    sink.catch_up(feeds.text_feed(spark, log_root))
    return sink.result().select("line")


def read_log_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a spool directory in bounded micro-batches, resuming from the Spark checkpoint on each restart."""
    sink = ingest.LineSink(create_scratch_warehouse(spark))
    return _create_replay(spark, data_dir).play(
        sink, partial(feeds.parquet_feed, spark, **feeds.build_spool_options())
    )


def stream_sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize visitor events with a two-minute inactivity timeout, merging sessions bridged by late events."""
    return _create_replay(spark, data_dir).play(
        VisitorSessions(create_scratch_warehouse(spark))
    )


def stream_area_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top 3 products by cart additions per province, directly from raw lines."""
    return _replay_geo_job(spark, data_dir, commerce.TopProducts)


def stream_trending_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top 3 categories by clicks over a one-hour window that slides every 15 minutes."""
    job = commerce.TrendingCategories(
        create_scratch_warehouse(spark), dataset.goods(spark, data_dir)
    )
    return _create_replay(spark, data_dir).play(job)


def stream_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each order to its payment within the next 30 minutes. The payment is null for unpaid orders."""
    return _create_replay(spark, data_dir).play(
        commerce.OrderPayments(create_scratch_warehouse(spark))
    )


def stream_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens across all text feeds in two-second tumbling windows of arrival time."""
    replay = StreamReplay(dataset.table(spark, data_dir, "text_feed"), by_feed=True)
    return replay.play(TokenCounts(create_scratch_warehouse(spark)))


def _create_replay(spark: SparkSession, data_dir: str, **layout) -> StreamReplay:
    return StreamReplay(dataset.table(spark, data_dir, "access_log"), **layout)


def _replay_geo_job(
    spark: SparkSession, data_dir: str, job_class: type, **options
) -> DataFrame:
    replay, ip_rules = run_concurrently(
        spark,
        lambda: _create_replay(spark, data_dir),
        lambda: dataset.read_ip_rules(spark, data_dir),
    )
    return replay.play(job_class(create_scratch_warehouse(spark), ip_rules, **options))
