"""Calendar arithmetic on epoch milliseconds. Nothing here depends on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    ceil,
    convert_timezone,
    date_add,
    date_from_unix_date,
    date_sub,
    dayofweek,
    dayofyear,
    expr,
    lit,
    struct,
    timestamp_add,
    timestamp_diff,
    trunc,
    when,
)

from footfall.functions.numbers import floor_div

UTC = "UTC"

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

PERIODS = ("week", "month", "season", "year")

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_LOCAL_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def day_of(epoch_ms: Column | str, zone: str = UTC) -> Column:
    """The calendar day in `zone` on which an instant lies."""
    if zone == UTC:
        return date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))
    utc_time = timestamp_add("MILLISECOND", epoch_ms, expr(_EPOCH))
    return convert_timezone(lit(UTC), lit(zone), utc_time).cast("date")


def midnight_ms(day: Column, zone: str = UTC) -> Column:
    """The instant at which a day begins in `zone`."""
    return _epoch_ms(day.cast("timestamp_ntz"), zone)


def parse_local_time(text: Column, zone: str = UTC) -> Column:
    """The instant that `yyyy-MM-dd HH:mm:ss` names in `zone`; null for other spellings and impossible times."""
    return _epoch_ms(
        when(text.rlike(_LOCAL_TIME_PATTERN), text.try_cast("timestamp_ntz")), zone
    )


def week_start(day: Column | str) -> Column:
    """The Sunday on or before a day."""
    return date_sub(day, dayofweek(day) - 1)


def week_number(day: Column | str) -> Column:
    """The number of a Sunday-first week. The week holding 1 January is week 1 on all its days."""
    saturday = date_add(week_start(day), 6)
    return ceil(dayofyear(saturday) / 7).cast("int")


def period_starts(day: Column | str, periods: tuple[str, ...] = PERIODS) -> Column:
    """An array of (date_type, period_start), one for each kind of period that the day lies in."""
    starts = {
        "week": week_start(day),
        "month": trunc(day, "month"),
        "season": trunc(day, "quarter"),
        "year": trunc(day, "year"),
    }
    return array(
        *(
            struct(lit(kind).alias("date_type"), starts[kind].alias("period_start"))
            for kind in periods
        )
    )


def _epoch_ms(wall_time: Column, zone: str) -> Column:
    utc_time = (
        wall_time if zone == UTC else convert_timezone(lit(zone), lit(UTC), wall_time)
    )
    return timestamp_diff("MILLISECOND", expr(_EPOCH), utc_time)
