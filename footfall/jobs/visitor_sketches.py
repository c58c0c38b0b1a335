"""Persistent daily HyperLogLog sketches, used to estimate visitors over longer periods without rescanning events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import hll_union_agg, trunc

from footfall.operators import estimates
from footfall.storage.schemas import TableSpec
from footfall.storage.warehouse import Warehouse

SKETCHES = TableSpec(
    "visitor_sketches",
    "event_date date, province string, visitors binary, month date",
    "month",
)


class VisitorSketches:
    """A table with one HyperLogLog sketch (a few kilobytes) per day and province."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(SKETCHES)

    def add(self, events: DataFrame) -> None:
        """Merge events into the daily sketches. This is idempotent and supports late-arriving events."""

        def union_sketches(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            grouped = existing_df.unionByName(new_df).groupBy(
                "month", "event_date", "province"
            )
            return grouped.agg(hll_union_agg("visitors").alias("visitors"))

        sketches = estimates.build_daily_province_sketches(events)
        self.table.merge(
            sketches.withColumn("month", trunc("event_date", "month")), union_sketches
        )

    def period_visitors(self) -> DataFrame:
        return estimates.period_visitors(self.table.read())
