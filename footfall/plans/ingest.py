"""Queries that parse, geolocate, audit and load the raw logs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.ingest import ingest_days
from footfall.operators import parsing, quality
from footfall.plans import workspace
from footfall.runtime import run_concurrently, new_scratch_path
from footfall.sources import dataset, logs
from footfall.storage.event_store import EventStore
from footfall.storage.warehouse import Warehouse
from footfall.vocabulary import EVENT_KEY, LOCATION_COLUMNS

STORED_COLUMNS = (
    *EVENT_KEY,
    "event_date",
    "ip",
    "sid",
    "b_n",
    "os_n",
    "kw",
    "gid",
    *LOCATION_COLUMNS,
)


def ingest_day_logs(
    spark: SparkSession, data_dir: str, days: Iterable[date | str] | None = None
) -> DataFrame:
    """Ingest the raw logs for `days` (default: all) into the event history and return the merged events."""
    return (
        load_logs(workspace.create_scratch_warehouse(spark), data_dir, days)
        .read()
        .select(*STORED_COLUMNS)
    )


def load_logs(
    warehouse: Warehouse, data_dir: str, days: Iterable[date | str] | None = None
) -> EventStore:
    """Stage the raw logs in daily directories and ingest them into a store seeded with the event history."""
    spark = warehouse.spark
    days = None if days is None else logs.parse_days(days)
    store, ip_rules, (log_root, available_days) = run_concurrently(
        spark,
        lambda: workspace.create_event_store(warehouse, data_dir),
        lambda: dataset.read_ip_rules(spark, data_dir),
        lambda: workspace.create_day_folders(spark, data_dir),
    )
    ingest_days(warehouse, log_root, available_days if days is None else days, ip_rules)
    return store


def read_day_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw lines and their partition dates from `yyyy/MM/dd` text directories, as the ingest job does."""
    return logs.read_day_logs(spark, *workspace.create_day_folders(spark, data_dir))


def load_ip_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid IP ranges from the rule text file. Malformed and overlapping rules are logged."""
    path = new_scratch_path(spark, "rule-file")
    dataset.table(spark, data_dir, "ip_rule_lines").write.text(path)
    return logs.read_ip_rule_file(spark, path).ranges


def parse_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw line into IP address, timestamp and request, or a reject reason if it is malformed."""
    lines = parsing.split_lines(dataset.read_log_lines(spark, data_dir))
    return lines.select("line_id", "ip", "access_time", "request", "reject_reason")


def expand_request_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and explode request parameters into one row per log line and parameter name."""
    return parsing.expand_parameters(dataset.read_log_lines(spark, data_dir)).drop(
        "log_day"
    )


def decode_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid raw line into a typed event, keeping duplicates."""
    return parsing.decode_events(dataset.read_log_lines(spark, data_dir)).select(
        "line_id",
        "ip",
        "access_time",
        "uid",
        "en",
        "sid",
        "b_n",
        "os_n",
        "kw",
        "gid",
        "url",
        "referrer",
    )


def geo_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocate the client IP address of each well-formed line."""
    lines = parsing.filter_accepted(
        parsing.split_lines(dataset.read_log_lines(spark, data_dir))
    )
    return (
        dataset.read_ip_rules(spark, data_dir)
        .locate(lines)
        .select("line_id", "ip", "ip_number", *LOCATION_COLUMNS)
    )


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw logs into events, deduplicating resent and conflicting beacons."""
    return quality.deduplicate_events(
        parsing.decode_events(dataset.read_log_lines(spark, data_dir))
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines read, rejected (by reason) and accepted per log date."""
    return quality.audit_lines(
        parsing.validate_lines(dataset.read_log_lines(spark, data_dir))
    )


def request_param_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the parameters sent by page tags, including their frequency and when they were first seen."""
    return quality.profile_parameters(
        parsing.expand_parameters(dataset.read_log_lines(spark, data_dir))
    )


def log_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival delays per feed and the age of the oldest data in each daily partition."""
    return quality.compute_arrival_delays(
        parsing.filter_accepted(
            parsing.split_lines(dataset.read_log_lines(spark, data_dir))
        )
    )


def reconcile_live_and_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile streaming metrics, which include duplicate beacons, with deduplicated batch metrics."""
    events = parsing.decode_events(dataset.read_log_lines(spark, data_dir))
    return quality.reconcile(events, dataset.read_ip_rules(spark, data_dir))
