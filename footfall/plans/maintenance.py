"""Queries that read or maintain the warehouse tables: the event store, the session table and the star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import cleaning, relocate
from footfall.jobs.session_table import SessionTable
from footfall.jobs.tracking_audit import audit_tracking
from footfall.operators import dimensions, selection, traffic
from footfall.plans import workspace
from footfall.plans.ingest import dedupe_events
from footfall.runtime import run_concurrently, materialize
from footfall.sources import dataset
from footfall.storage.star_schema import StarSchema
from footfall.vocabulary import (
    ADD_TO_CART,
    EVENT_KEY,
    ORDER,
    PAGE_VIEW,
    PAYMENT,
    LOCATION_COLUMNS,
    SEARCH,
)


def write_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event history to a date-partitioned event store and read it back."""
    return (
        workspace.create_event_store(
            workspace.create_scratch_warehouse(spark), data_dir
        )
        .read()
        .drop("params")
    )


def scan_events(
    spark: SparkSession,
    data_dir: str,
    start_ms: int | None = None,
    end_ms: int | None = None,
) -> DataFrame:
    """Select the report columns for events in a time range (default: all events)."""
    return selection.scan_events(dataset.events(spark, data_dir), start_ms, end_ms)


def filter_events(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = (PAGE_VIEW, SEARCH, ADD_TO_CART, ORDER, PAYMENT),
    any_filled: Sequence[str] = ("gid", "kw"),
) -> DataFrame:
    """Filter events by name and populated columns (default: shopping events with a product id or keyword)."""
    return selection.filter_events(
        dataset.events(spark, data_dir), names, any_filled
    ).select(*selection.REPORT_COLUMNS)


def relocate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill event store locations using the current IP rules and return the events whose location changed."""
    store = workspace.create_event_store(
        workspace.create_scratch_warehouse(spark), data_dir
    )
    return relocate.backfill_locations(
        store, dataset.read_ip_rules(spark, data_dir)
    ).drop("event_date")


def clean_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an event store without bots or double-fired beacons, and return each event's reject reason, if any."""
    flagged_df = cleaning.clean_events(
        dataset.events(spark, data_dir), workspace.create_scratch_warehouse(spark)
    )
    return flagged_df.select(*EVENT_KEY, "event_date", "reject_reason")


def audit_event_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit for missing, misfired or incomplete beacons, counting checked and failed events per day and check."""
    events = dataset.events(spark, data_dir)
    goods_df = dataset.goods(spark, data_dir)
    return audit_tracking(events, goods_df, workspace.create_scratch_warehouse(spark))


def merge_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session table from the event history, merge in the raw logs and report each session's change."""
    table = SessionTable(workspace.create_scratch_warehouse(spark))
    table.merge(dataset.events(spark, data_dir))
    return table.read(since_merge=table.merge(dedupe_events(spark, data_dir)))


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for all dates with at least one event."""
    return dimensions.build_date_dimension(
        dataset.events(spark, data_dir).select("event_date")
    )


def upsert_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all event and log dates into the date dimension and return it."""
    star_schema = StarSchema(workspace.create_scratch_warehouse(spark))
    star_schema.dates.append(dataset.table(spark, data_dir, "dimension_date"))
    log_days_df = dataset.table(spark, data_dir, "access_log").select("log_day")
    star_schema.add_days(
        dataset.events(spark, data_dir).select("event_date").union(log_days_df)
    )
    return star_schema.dates.read()


def upsert_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every country, province and city in the events into the location dimension and return it."""
    star_schema = StarSchema(workspace.create_scratch_warehouse(spark))
    star_schema.locations.append(dataset.table(spark, data_dir, "dimension_location"))
    star_schema.add_places(
        traffic.explode_location_levels(
            dataset.events(spark, data_dir).select(*LOCATION_COLUMNS).distinct()
        )
    )
    return star_schema.locations.read()


def flow_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic metrics with date and location replaced by their dimension keys."""
    star_schema, flow_df = _build_star_schema_and_flow(spark, data_dir)
    star_schema.add_members(flow_df)
    return star_schema.as_facts(flow_df)


def upsert_flow_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the star schema from the event history and return its fact table."""
    star_schema, flow_df = _build_star_schema_and_flow(spark, data_dir)
    star_schema.publish(flow_df)
    return star_schema.facts.read()


def _build_star_schema_and_flow(spark: SparkSession, data_dir: str) -> list:
    return run_concurrently(
        spark,
        lambda: workspace.create_star_schema(
            workspace.create_scratch_warehouse(spark), data_dir
        ),
        lambda: materialize(
            traffic.compute_daily_flow(dataset.events(spark, data_dir)), "daily-flow"
        ),
    )
