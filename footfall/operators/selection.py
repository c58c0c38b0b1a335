"""Filter events by time, name and content, using predicates that push down to the Parquet scan."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from footfall.functions.events import is_event
from footfall.functions.text import not_blank
from footfall.functions.time import UTC, day_of

REPORT_COLUMNS = (
    "uid",
    "sid",
    "en",
    "access_time",
    "b_n",
    "os_n",
    "kw",
    "gid",
    "country",
    "province",
    "city",
)


def with_zone_metadata(events: DataFrame, zone: str) -> DataFrame:
    """Record the time zone of `event_date` in its column metadata. UTC is assumed when this is absent."""
    return events.withMetadata("event_date", {"zone": zone})


def get_time_zone(events: DataFrame) -> str:
    return events.schema["event_date"].metadata.get("zone", UTC)


def filter_time_ranges(
    events: DataFrame, ranges: Iterable[tuple[int, int]]
) -> DataFrame:
    """Return the events in any of the half-open [start, end) `ranges`, given in epoch milliseconds.

    The `event_date` predicate is logically redundant but enables partition pruning. It is kept separate from
    the `access_time` predicate, because a predicate mixing the two could not be pushed down to Parquet.
    """
    zone = get_time_zone(events)
    bounds = [
        (_epoch_ms_literal(start), _epoch_ms_literal(end - 1))
        for start, end in _merge_ranges(ranges)
    ]
    time_filters = [col("access_time").between(first, last) for first, last in bounds]
    date_filters = [
        col("event_date").between(day_of(first, zone), day_of(last, zone))
        for first, last in bounds
    ]
    return events.filter(_balanced_or(time_filters) & _balanced_or(date_filters))


def scan_events(
    events: DataFrame, start_ms: int | None = None, end_ms: int | None = None
) -> DataFrame:
    """Select the report columns for events in [`start_ms`, `end_ms`). None leaves that end unbounded."""
    access_time = col("access_time")
    event_date = col("event_date")
    zone = get_time_zone(events)
    if start_ms is not None:
        events = events.filter(
            (access_time >= start_ms)
            & (event_date >= day_of(_epoch_ms_literal(start_ms), zone))
        )
    if end_ms is not None:
        events = events.filter(
            (access_time < end_ms)
            & (event_date <= day_of(_epoch_ms_literal(end_ms - 1), zone))
        )
    return events.select(*REPORT_COLUMNS)


def filter_events(
    events: DataFrame, names: Sequence[str] = (), any_non_blank: Sequence[str] = ()
) -> DataFrame:
    """Return events with one of `names` and a non-blank value in at least one `any_non_blank` column.

    An empty list disables the corresponding filter.
    """
    if names:
        events = events.filter(is_event(*names))
    if any_non_blank:
        events = events.filter(not_blank(concat_ws("", *any_non_blank)))
    return events


def _epoch_ms_literal(epoch_ms: int) -> Column:
    return lit(epoch_ms).cast("long")


def _balanced_or(conditions: list[Column]) -> Column:
    """Combine `conditions` into a balanced OR tree, since a chain of thousands would overflow the optimizer's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return _balanced_or(conditions[:middle]) | _balanced_or(conditions[middle:])


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges and drop empty ones."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(bounds for bounds in ranges if bounds[0] < bounds[1]):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
