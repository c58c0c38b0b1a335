"""Audience metrics: new and distinct visitors, retention, visitor profiles and crawler detection.

Distinct counts are exact. Spark partially aggregates within each task and then shuffles on the grouping key
plus `uid`, so neither a highly active visitor nor a large province causes skew. Per-visitor windows run on
one row per active day, never on raw events.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    grouping,
    lag,
    lead,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from footfall.functions.events import count_events, is_event
from footfall.functions.numbers import floor_div
from footfall.functions.time import MINUTE_MS, week_start
from footfall.operators.commerce import join_category
from footfall.operators.skew import SLICE_MS
from footfall.runtime import materialize
from footfall.vocabulary import (
    ADD_TO_CART,
    FIRST_VISIT,
    PAGE_VIEW,
    PAYMENT,
    LOCATION_COLUMNS,
)

DEVICE_COLUMNS = ("b_n", "os_n", "b_rst")


def count_new_users(events: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Count first-visit beacons per group. Repeated beacons are not deduplicated."""
    return (
        events.filter(is_event(FIRST_VISIT))
        .groupBy(*group_by)
        .agg(count("*").alias("new_users"))
    )


def count_visitors(
    events: DataFrame, group_by: Sequence[str], name: str = "uv"
) -> DataFrame:
    """Count distinct visitors per group."""
    return events.groupBy(*group_by).agg(count_distinct("uid").alias(name))


def first_visits(events: DataFrame) -> DataFrame:
    """Return each visitor's earliest event and whether they have any first-visit beacon."""
    columns = ("event_date", "sid", *LOCATION_COLUMNS)
    return (
        events.groupBy("uid")
        .agg(
            F.min(struct("access_time", "en", *columns)).alias("first"),
            bool_or(is_event(FIRST_VISIT)).alias("has_launch"),
        )
        .select(
            "uid",
            "first.access_time",
            *(f"first.{name}" for name in columns),
            "has_launch",
        )
    )


def device_cube(
    events: DataFrame, dimensions: Sequence[str] = DEVICE_COLUMNS
) -> DataFrame:
    """Count visitors and page views for every subset of `dimensions`; `dims` identifies the grouping set.

    Events are pre-aggregated to one row per visitor and device before the cube expands them.
    """
    dims = concat_ws(",", *(when(grouping(name) == 0, name) for name in dimensions))
    return (
        events.groupBy(*dimensions, "uid")
        .agg(count_events(PAGE_VIEW).alias("pv"))
        .cube(*dimensions)
        .agg(
            dims.alias("dims"),
            count_distinct("uid").alias("uv"),
            F.sum("pv").alias("pv"),
        )
        .select("dims", *dimensions, "uv", "pv")
    )


def rolling_visitors(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count distinct visitors over trailing windows of `window_days` days, for every date in the history.

    Each visitor is counted only through their most recent active day, which is valid until their next one.
    This makes the counts additive, so they are aggregated before being exploded over the following days.
    """
    max_window_days = max(window_days)
    gap_days = datediff(lead("event_date").over(_visitor_day_window()), "event_date")
    gap_counts = materialize(
        _active_days(events)
        .select(
            "event_date", least(gap_days, lit(max_window_days)).alias("days_as_latest")
        )
        .groupBy("event_date", "days_as_latest")
        .agg(count("*").alias("visitors")),
        "visitor-pauses",
    )
    rolling_counts = (
        gap_counts.withColumn(
            "age", explode(sequence(lit(0), col("days_as_latest") - 1))
        )
        .groupBy(date_add("event_date", "age").alias("event_date"))
        .agg(
            *(
                F.sum(when(col("age") < days, col("visitors"))).alias(f"uv_{days}d")
                for days in window_days
            )
        )
    )
    date_spine = _build_date_spine(gap_counts).select(
        explode("days").alias("event_date")
    )
    return date_spine.join(rolling_counts, "event_date", "left").fillna(0)


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of visitors, defined by the week they were first seen."""
    active_weeks = events.select(
        "uid", week_start("event_date").alias("week")
    ).distinct()
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("uid"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("active_visitors"))
        .withColumn(
            "cohort_size",
            F.max("active_visitors").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_visitors") / col("cohort_size"))
    )


def visitor_lifecycle(events: DataFrame, retained_days: int = 7) -> DataFrame:
    """Count each day's visitors as new, retained (seen within `retained_days`) or reactivated (`revived_visitors`)."""
    days_since_last_visit = col("days_away")
    return (
        _active_days(events)
        .withColumn(
            "days_away",
            datediff("event_date", lag("event_date").over(_visitor_day_window())),
        )
        .groupBy("event_date")
        .agg(
            count("*").alias("uv"),
            count_if(days_since_last_visit.isNull()).alias("new_visitors"),
            count_if(days_since_last_visit <= retained_days).alias("retained_visitors"),
            count_if(days_since_last_visit > retained_days).alias("revived_visitors"),
        )
    )


def detect_visitor_spikes(
    events: DataFrame, baseline_days: int = 7, factor: int = 2, margin: int = 5
) -> DataFrame:
    """Compare each province's daily visitors with the median of the previous `baseline_days`, zero-filling gaps.

    A day is a spike if it reaches `factor` times that median and exceeds it by at least `margin`.
    """
    daily_visitors = materialize(
        count_visitors(events, ["province", "event_date"]), "province-days"
    )
    grid = (
        daily_visitors.select("province")
        .distinct()
        .withColumn("event_date", explode(_build_date_spine(daily_visitors).scalar()))
    )
    baseline_window = (
        Window.partitionBy("province")
        .orderBy("event_date")
        .rowsBetween(-baseline_days, -1)
    )
    uv, baseline = col("uv"), col("baseline_uv")
    return (
        grid.join(daily_visitors, ["province", "event_date"], "left")
        .fillna(0, ["uv"])
        .withColumn("recent", collect_list(uv).over(baseline_window))
        .filter(size("recent") == baseline_days)
        .select(
            "province",
            "event_date",
            uv,
            sort_array("recent")[baseline_days // 2].alias("baseline_uv"),
        )
        .withColumn("is_spike", (uv >= factor * baseline) & (uv >= baseline + margin))
    )


def build_visitor_profiles(events: DataFrame, goods: DataFrame) -> DataFrame:
    """Build one row per visitor with their activity, purchases, latest province and most frequent category."""
    counted_events = {
        "page_views": PAGE_VIEW,
        "carts": ADD_TO_CART,
        "payments": PAYMENT,
    }
    sessions = events.groupBy("uid", "sid").agg(
        F.min("access_time").alias("first_ms"),
        F.max(struct("access_time", "en", "province")).alias("latest"),
        collect_set("event_date").alias("days"),
        *(
            count_events(event_name).alias(column)
            for column, event_name in counted_events.items()
        ),
    )
    # Sessions are exploded to one row per active day; aggregate metrics from the first row only to avoid double counting.
    is_first_row = col("position") == 0
    activity = (
        sessions.select("*", posexplode("days").alias("position", "day"))
        .groupBy("uid")
        .agg(
            F.min("first_ms").alias("first_ms"),
            F.max("latest")["access_time"].alias("last_ms"),
            size(collect_set("day")).cast("long").alias("active_days"),
            count(when(is_first_row, col("sid"))).alias("sessions"),
            *(
                F.sum(when(is_first_row, col(column))).alias(column)
                for column in counted_events
            ),
            F.max("latest")["province"].alias("last_province"),
        )
    )
    top_categories = (
        join_category(events, goods, spread_by="access_time")
        .groupBy("uid", "category_id")
        .count()
        .groupBy("uid")
        .agg(
            min_by("category_id", struct(-col("count"), "category_id")).alias(
                "top_category_id"
            )
        )
    )
    return activity.join(top_categories, "uid", "left")


def detect_crawler_ips(
    events: DataFrame, min_views: int = 20, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Return IP addresses with at least `min_views` page views within `window_ms`, which suggests a crawler.

    The sliding count is partitioned by IP and time slice. Views near the end of a slice are replicated into the
    next one, so every window is complete without one task having to process an IP's entire history.
    """
    views = events.filter(is_event(PAGE_VIEW))
    slice_ms = max(SLICE_MS, 2 * window_ms)
    event_slice = floor_div("access_time", slice_ms)
    slices = sequence(
        event_slice, floor_div(col("access_time") + (window_ms - 1), slice_ms)
    )
    slice_window = Window.partitionBy("ip", "slice").orderBy("access_time")
    # Subtracting two cumulative sums is O(1) per row, whereas Spark recomputes a sliding frame for every row.
    cumulative_views = F.sum("views").over(slice_window)
    expired_views = F.sum("views").over(
        slice_window.rangeBetween(Window.unboundedPreceding, -window_ms)
    )
    peaks = (
        views.withColumn("slice", explode(slices))
        .groupBy("ip", "slice", "access_time")
        .agg(count("*").alias("views"))
        .withColumn("recent", cumulative_views - coalesce(expired_views, lit(0)))
        .filter((col("slice") == event_slice) & (col("recent") >= min_views))
        .groupBy("ip")
        .agg(
            F.max("recent").alias("peak_views"),
            min_by("access_time", struct(-col("recent"), "access_time")).alias(
                "peak_ms"
            ),
        )
    )
    totals = views.groupBy("ip").agg(
        count("*").alias("page_views"), count_distinct("uid").alias("visitors")
    )
    return peaks.join(totals.filter(col("page_views") >= min_views), "ip")


def _active_days(events: DataFrame) -> DataFrame:
    return events.select("uid", "event_date").distinct()


def _visitor_day_window():
    return Window.partitionBy("uid").orderBy("event_date")


def _build_date_spine(df: DataFrame) -> DataFrame:
    """Return a single row whose `days` array holds every date from the minimum to the maximum `event_date`."""
    return df.agg(sequence(F.min("event_date"), F.max("event_date")).alias("days"))
