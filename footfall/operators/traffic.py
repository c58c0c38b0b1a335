"""Traffic metrics at country, province and city level.

Visitor, session and bounce counts are not additive across cities, so each level is aggregated separately.
Events are first pre-aggregated by day, city and member (a visitor or a session), which leaves few rows even
for very active members. These rows are repartitioned by member before being exploded into location levels
and periods, so the exploded rows are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from footfall.functions.events import count_events
from footfall.functions.time import PERIODS, period_starts
from footfall.vocabulary import ALL, FIRST_VISIT, PAGE_VIEW, LOCATION_COLUMNS


def explode_location_levels(df: DataFrame) -> DataFrame:
    """Explode each row into country, province and city levels. Rolled-up columns are set to `all`."""
    levels = array(
        *(
            struct(
                *LOCATION_COLUMNS[:depth],
                *(lit(ALL).alias(name) for name in LOCATION_COLUMNS[depth:])
            )
            for depth in range(1, len(LOCATION_COLUMNS) + 1)
        )
    )
    other_cols = [name for name in df.columns if name not in LOCATION_COLUMNS]
    # A location literally named `all` would otherwise duplicate its parent level's row.
    is_distinct = (col("_level") == 0) | (
        get(array(*LOCATION_COLUMNS), "_level") != ALL
    )
    return (
        df.select(*other_cols, posexplode(levels).alias("_level", "_place"))
        .select(*other_cols, "_level", "_place.*")
        .filter(is_distinct)
        .drop("_level")
    )


def compute_daily_flow(events: DataFrame) -> DataFrame:
    """Count new users, visitors, page views, sessions and bounces per day and location."""
    activity_df = _aggregate_member_activity(events).repartition("event_date", "member")
    return _compute_flow_metrics(
        explode_location_levels(activity_df), ["event_date", *LOCATION_COLUMNS]
    )


def compute_period_flow(
    events: DataFrame, periods: tuple[str, ...] = PERIODS
) -> DataFrame:
    """Compute traffic metrics by week, month, quarter and year, counting visitors and sessions once per period."""
    activity_df = _aggregate_member_activity(events).repartition("country", "member")
    period_df = activity_df.select("*", inline(period_starts("event_date", periods)))
    return _compute_flow_metrics(
        explode_location_levels(period_df),
        ["date_type", "period_start", *LOCATION_COLUMNS],
    )


def _aggregate_member_activity(events: DataFrame) -> DataFrame:
    return (
        events.select(
            "event_date",
            *LOCATION_COLUMNS,
            "en",
            posexplode(array("uid", "sid")).alias("kind", "member")
        )
        .filter(col("member").isNotNull())
        .groupBy(
            "event_date",
            *LOCATION_COLUMNS,
            (col("kind") == 1).alias("is_session"),
            "member"
        )
        .agg(
            count("*").alias("events"),
            count_events(FIRST_VISIT).alias("nu"),
            count_events(PAGE_VIEW).alias("pv"),
        )
    )


def _compute_flow_metrics(activity_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate member activity into traffic metrics, grouped by `keys`.

    A bounce is a session with exactly one event in the group, so a session can count as a bounce at city
    level but not at province or country level.
    """
    is_session = col("is_session")
    is_visitor = ~col("is_session")
    return (
        activity_df.groupBy(*keys, "is_session", "member")
        .agg(*(F.sum(name).alias(name) for name in ("events", "nu", "pv")))
        .groupBy(*keys)
        .agg(
            F.sum(when(is_visitor, col("nu"))).alias("nu"),
            count_if(is_visitor).alias("uv"),
            F.sum(when(is_visitor, col("pv"))).alias("pv"),
            count_if(is_session).alias("sn"),
            count_if(is_session & (col("events") == 1)).alias("bounces"),
        )
    )
