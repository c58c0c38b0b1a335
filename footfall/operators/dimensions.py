"""Date and location dimensions of the traffic star schema.

Existing surrogate keys never change. New members are found with a single anti-join and assigned ids in
natural key order, so the ids are deterministic regardless of task scheduling.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, lit, month, quarter, year

from footfall.functions.time import week_number
from footfall.vocabulary import FLOW_MEASURES, LOCATION_COLUMNS


def build_date_dimension(dates: DataFrame) -> DataFrame:
    """Derive calendar attributes for each distinct date in the single-column DataFrame `dates`."""
    return (
        dates.toDF("calendar")
        .distinct()
        .select(
            year("calendar").alias("cal_year"),
            quarter("calendar").alias("season"),
            month("calendar").alias("cal_month"),
            week_number("calendar").alias("cal_week"),
            dayofmonth("calendar").alias("cal_day"),
            "calendar",
            lit("day").alias("date_type"),
        )
    )


def find_missing_members(
    candidates: DataFrame, dimension: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of `candidates` whose key is not in `dimension`."""
    return candidates.join(dimension, list(key_cols), "left_anti").distinct()


def build_flow_facts(
    daily_flow: DataFrame, date_dim: DataFrame, location_dim: DataFrame
) -> DataFrame:
    """Replace the date and location of daily metrics with surrogate keys. Duplicate members use their lowest id."""
    date_ids = date_dim.groupBy(col("calendar").alias("event_date")).agg(
        F.min("date_id").alias("date_id")
    )
    location_ids = location_dim.groupBy(*LOCATION_COLUMNS).agg(
        F.min("location_id").alias("location_id")
    )
    return (
        daily_flow.join(date_ids, "event_date")
        .join(location_ids, list(LOCATION_COLUMNS))
        .select(
            "date_id", "location_id", *FLOW_MEASURES, col("event_date").alias("created")
        )
    )
