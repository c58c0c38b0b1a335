"""Operators for sessions identified by the page tag's `sid` and sessions derived from inactivity gaps.

Functions that take `by` compute their result separately for each value of those columns, such as `task_id`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    nullif,
    sequence,
    sort_array,
    struct,
    when,
)

from footfall.functions.events import (
    count_events,
    has_session_id,
    is_cart_addition,
    is_search,
)
from footfall.functions.numbers import floor_div, rounded_ratio
from footfall.functions.time import DAY_MS, MINUTE_MS, SECOND_MS
from footfall.operators.skew import SLICE_MS, with_running_total
from footfall.vocabulary import PAGE_VIEW, LOCATION_COLUMNS

Ranges = Mapping[str, tuple[int, int | None]]

# Inactivity timeout: a visitor's session ends after more than this long without an event.
SESSION_GAP_MS = 120_000

# Report labels with their inclusive bounds: session duration in seconds, and depth in page views.
DURATION_RANGES: Ranges = {
    "1s_3s": (0, 3),
    "4s_6s": (4, 6),
    "7s_9s": (7, 9),
    "10s_30s": (10, 30),
    "30s_60s": (31, 60),
    "1m_3m": (61, 180),
    "3m_10m": (181, 600),
    "10m_30m": (601, 1800),
    "30m": (1801, None),
}
DEPTH_RANGES: Ranges = {
    "1_3": (1, 3),
    "4_6": (4, 6),
    "7_9": (7, 9),
    "10_30": (10, 30),
    "30_60": (31, 60),
    "60": (61, None),
}


def span_aggregates() -> list[Column]:
    """Return aggregates that summarize events as a span. Use `span_merge_aggregates` to combine spans."""
    return [
        F.min("access_time").alias("start_ms"),
        F.max("access_time").alias("end_ms"),
        count("*").alias("event_count"),
        count_events(PAGE_VIEW).alias("page_views"),
    ]


def span_merge_aggregates() -> list[Column]:
    return [
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.sum("event_count").alias("event_count"),
        F.sum("page_views").alias("page_views"),
    ]


def compute_session_spans(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per `sid` with its start and end time, event and page view counts, and duration in whole seconds."""
    spans = events.filter(has_session_id()).groupBy(*by, "sid").agg(*span_aggregates())
    return spans.withColumn("duration_s", _duration_s())


def merge_partial_spans(partial_spans: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial `compute_session_spans` results into one span per session."""
    return (
        partial_spans.groupBy(*by, "sid")
        .agg(*span_merge_aggregates())
        .withColumn("duration_s", _duration_s())
    )


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session with its initial location, duration, depth, search keywords and cart additions.

    The lists are sorted and concatenated per time slice in parallel, so for a very long session the final task
    only has to combine pre-aggregated strings.
    """

    def concat_ordered(order_col: str, value_col: str, condition: Column) -> Column:
        entries = sort_array(
            collect_list(when(condition, struct(order_col, value_col)))
        )
        return nullif(array_join(entries[value_col], ","), lit(""))

    slices = (
        events.filter(has_session_id())
        .groupBy("sid", floor_div("access_time", SLICE_MS))
        .agg(
            *span_aggregates(),
            F.min(struct("access_time", *LOCATION_COLUMNS)).alias("origin"),
            concat_ordered("access_time", "kw", is_search()).alias("keywords"),
            concat_ordered("access_time", "gid", is_cart_addition()).alias("goods_ids"),
        )
    )
    list_cols = ("keywords", "goods_ids")
    return (
        slices.groupBy("sid")
        .agg(
            *span_merge_aggregates(),
            F.min("origin").alias("origin"),
            *(
                concat_ordered("start_ms", name, col(name).isNotNull()).alias(name)
                for name in list_cols
            ),
        )
        .select(
            "sid",
            *(f"origin.{level}" for level in LOCATION_COLUMNS),
            _duration_s().alias("duration_s"),
            "page_views",
            *list_cols,
        )
    )


def compute_histogram(
    sessions: DataFrame, metric_col: str, ranges: Ranges, label_col: str
) -> DataFrame:
    """Count the sessions whose `metric_col` falls in each range. Returns one row per range, including empty ones."""
    counts = sessions.agg(
        *(
            _count_in_range(metric_col, bounds).alias(name)
            for name, bounds in ranges.items()
        )
    )
    return counts.unpivot([], list(ranges), label_col, "session_count")


def compute_session_stats(
    sessions: DataFrame,
    groups: DataFrame,
    duration_ranges: Ranges = DURATION_RANGES,
    depth_ranges: Ranges = DEPTH_RANGES,
) -> DataFrame:
    """Compute the session count, duration and depth distributions, and their means for each row of `groups`.

    A session without page views falls in no depth range but counts toward the total, so the depth ratios may sum
    to less than 1. A group without sessions has null ratios and means.
    """
    totals = {
        f"time_{name}": _count_in_range("duration_s", bounds)
        for name, bounds in duration_ranges.items()
    }
    totals |= {
        f"step_{name}": _count_in_range("page_views", bounds)
        for name, bounds in depth_ranges.items()
    }
    totals |= {"avg_duration_s": F.sum("duration_s"), "avg_depth": F.sum("page_views")}
    group_totals = sessions.groupBy(*groups.columns).agg(
        count("*").alias("session_count"),
        *(total.alias(name) for name, total in totals.items()),
    )
    ratios = {name: rounded_ratio(name, "session_count") for name in totals}
    return (
        groups.join(group_totals, groups.columns, "left")
        .fillna(0, ["session_count"])
        .withColumns(ratios)
    )


def aggregate_time_buckets(
    events: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Aggregate each visitor's events into time buckets of `gap_ms`.

    No gap within a bucket is long enough to end a session, so sessions can be built from these rows alone. At the
    default gap, this limits even the most active visitor to a few hundred rows per day.
    """
    return events.groupBy("uid", _time_bucket(gap_ms)).agg(*span_aggregates())


def sessionize(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Add each event's per-visitor `session_no` and that session's `session_start_ms`."""
    bucket_sessions = _assign_session_numbers(
        aggregate_time_buckets(events, gap_ms), gap_ms
    ).select("uid", "tick", "session_no", "session_start_ms")
    return (
        events.select("*", _time_bucket(gap_ms))
        .join(bucket_sessions, ["uid", "tick"])
        .drop("tick")
    )


def sessionize_spans(spans: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Merge each visitor's spans (time buckets or existing sessions) that overlap or are at most `gap_ms` apart."""
    return (
        _assign_session_numbers(spans, gap_ms)
        .groupBy("uid", "session_no")
        .agg(*span_merge_aggregates())
        .drop("session_no")
    )


def compute_daily_peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Return the peak number of concurrent sessions per UTC day and the first millisecond it was reached.

    Uses a sweep line: each session is split at midnight and emits +1 at its start and -1 after its end. Days are
    then independent, and the number of open sessions is a running total within the day.
    """
    days = sequence(floor_div("start_ms", DAY_MS), floor_div("end_ms", DAY_MS))
    day_start_ms = col("day") * DAY_MS
    deltas = array(
        struct(greatest("start_ms", day_start_ms).alias("at_ms"), lit(1).alias("step")),
        struct(
            least(col("end_ms") + 1, day_start_ms + DAY_MS).alias("at_ms"),
            lit(-1).alias("step"),
        ),
    )
    net_changes = (
        sessions.withColumn("day", explode(days))
        .select("day", inline(deltas))
        .groupBy("day", "at_ms")
        .agg(F.sum("step").alias("step"))
    )
    return (
        with_running_total(
            net_changes, ["day"], position="at_ms", amount="step", width=5 * MINUTE_MS
        )
        .groupBy(date_from_unix_date(col("day").cast("int")).alias("event_date"))
        .agg(
            F.max("running_total").alias("peak_sessions"),
            min_by("at_ms", struct(-col("running_total"), "at_ms")).alias("peak_ms"),
        )
    )


def _duration_s() -> Column:
    return floor_div(col("end_ms") - col("start_ms"), SECOND_MS)


def _time_bucket(gap_ms: int) -> Column:
    return floor_div("access_time", gap_ms).alias("tick")


def _count_in_range(metric_col: str, bounds: tuple[int, int | None]) -> Column:
    low, high = bounds
    return count_if(
        col(metric_col) >= low if high is None else col(metric_col).between(low, high)
    )


def _assign_session_numbers(spans: DataFrame, gap_ms: int) -> DataFrame:
    visitor_window = Window.partitionBy("uid").orderBy("start_ms")
    previous_max_end = F.max("end_ms").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = previous_max_end.isNull() | (
        col("start_ms") - previous_max_end > gap_ms
    )
    return (
        spans.withColumn("_opening_ms", when(is_new_session, col("start_ms")))
        .withColumns(
            {
                "session_no": count("_opening_ms").over(visitor_window),
                "session_start_ms": F.max("_opening_ms").over(visitor_window),
            }
        )
        .drop("_opening_ms")
    )
