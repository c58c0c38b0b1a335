"""Scratch tables seeded from a data directory, for queries that run jobs with write side effects."""

from datetime import date

from pyspark.sql import SparkSession

from footfall.runtime import new_scratch_path
from footfall.sources import dataset, logs
from footfall.storage.event_store import EventStore
from footfall.storage.star_schema import StarSchema
from footfall.storage.warehouse import Warehouse


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_event_store(warehouse: Warehouse, data_dir: str) -> EventStore:
    """Create an event store seeded with the event history in `data_dir`."""
    store = EventStore(warehouse)
    store.replace_days(dataset.events(warehouse.spark, data_dir))
    return store


def create_star_schema(warehouse: Warehouse, data_dir: str) -> StarSchema:
    """Create a star schema seeded with the dimensions and prior facts in `data_dir`."""
    star_schema = StarSchema(warehouse)
    table_names = ("dimension_date", "dimension_location", "prior_location_flow")
    star_schema.load(
        *(dataset.table(warehouse.spark, data_dir, name) for name in table_names)
    )
    return star_schema


def create_day_folders(spark: SparkSession, data_dir: str) -> tuple[str, list[date]]:
    """Write the raw log lines as text to `yyyy/MM/dd` directories and return the root path and the dates written."""
    root = new_scratch_path(spark, "logs")
    return root, logs.write_day_logs(
        dataset.table(spark, data_dir, "access_log"), root, delivery="lines"
    )
