"""Parse raw beacon log lines into events.

The line format is `client address|epoch seconds|server|request`. Each step takes a batch or streaming DataFrame
with a `line` column, preserves its other columns, and needs no shuffle. Malformed lines never fail a job; they
get a `reject_reason`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode_outer,
    get,
    inline,
    rpad,
    size,
    struct,
    substring_index,
    when,
)

from footfall.functions import query_string
from footfall.functions.query_string import has_parameter, get_parameter
from footfall.functions.text import not_blank, split_fields, trim_controls
from footfall.functions.time import UTC, day_of
from footfall.functions.web import is_ipv4
from footfall.vocabulary import SEARCH

# Event columns copied unchanged from a request parameter, mapped to the parameter name.
COLUMN_TO_PARAMETER = {
    "sid": "sid",
    "b_n": "b_n",
    "os_n": "os_n",
    "url": "url",
    "referrer": "ref",
    "tt": "tt",
    "b_usa": "b_usa",
    "b_rst": "b_rst",
    "lang": "l",
    "ct": "ct",
}

_FIELD_COUNT = 4
_EPOCH_SECONDS_PATTERN = r"\A[0-9]{1,10}(?:\.[0-9]+)?\z"


def split_lines(lines: DataFrame) -> DataFrame:
    """Add `ip`, `access_time`, `request` and `reject_reason`. The first three are null for rejected lines."""
    fields = col("_fields")
    split_df = lines.withColumn(
        "_fields", split_fields("line", "|", limit=_FIELD_COUNT + 1)
    ).withColumns({"ip": trim_controls(get(fields, 0)), "_seconds": get(fields, 1)})
    reason = (
        when(col("line").isNull(), "blank")
        .when(
            size(fields) != _FIELD_COUNT,
            when(not_blank("line"), "field_count").otherwise("blank"),
        )
        .when(~col("_seconds").rlike(_EPOCH_SECONDS_PATTERN), "bad_time")
        .when(~is_ipv4("ip"), "bad_ip")
    )
    columns = {
        "ip": col("ip"),
        "access_time": _parse_epoch_ms("_seconds"),
        "request": trim_controls(get(fields, 3)),
    }
    return (
        _with_pushdown_barrier(split_df, reject_reason=reason)
        .withColumns(
            {name: when(_is_accepted(), column) for name, column in columns.items()}
        )
        .drop("_fields", "_seconds")
    )


def with_access_time(lines: DataFrame) -> DataFrame:
    """Add `access_time`, or null if it is invalid, without splitting or validating the rest of the line."""
    with_seconds = lines.withColumn(
        "_seconds", substring_index(substring_index("line", "|", 2), "|", -1)
    )
    access_time = when(
        col("_seconds").rlike(_EPOCH_SECONDS_PATTERN), _parse_epoch_ms("_seconds")
    )
    return with_seconds.withColumn("access_time", access_time).drop("_seconds")


def parse_requests(lines: DataFrame) -> DataFrame:
    """Apply `split_lines`, add the normalized `query`, and reject lines whose query has an invalid escape."""
    normalized = col("_tidied")
    requests = (
        split_lines(lines)
        .withColumn("query", query_string.extract_well_formed_query("request"))
        .withColumn(
            "_tidied",
            when(col("query").isNull(), query_string.normalize_query("request")),
        )
    )
    return _with_pushdown_barrier(
        requests,
        query=coalesce("query", query_string.unescape_parameter_names(normalized)),
        reject_reason=coalesce(
            "reject_reason", when(query_string.has_bad_escape(normalized), "bad_escape")
        ),
    ).drop("_tidied")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Apply `parse_requests` and also reject lines with no visitor ID or no event name."""
    has_visitor = has_parameter("uid") | has_parameter("uuid")
    missing_field_reason = when(~has_visitor, "no_uid").when(
        ~has_parameter("en"), "no_en"
    )
    return parse_requests(lines).withColumn(
        "reject_reason", coalesce("reject_reason", missing_field_reason)
    )


def filter_accepted(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that have no reject reason."""
    return validated_lines.filter(_is_accepted()).drop("reject_reason")


def with_event_columns(requests: DataFrame, zone: str = UTC) -> DataFrame:
    """Add the event columns to accepted lines. Spark prunes any that are not read downstream.

    The legacy page tag sends the visitor ID as `uuid` and the search keyword as `gid`; both are normalized here.
    Server-recorded fields (`ip`, `access_time`) are never overridden by a parameter of the same name.
    """
    return with_event_details(with_event_key(requests), zone)


def with_event_key(requests: DataFrame) -> DataFrame:
    """Add `en` and `uid`, which together with `access_time` identify an event."""
    visitor_id = coalesce(get_parameter("uid"), get_parameter("uuid"))
    return _with_pushdown_barrier(requests, en=get_parameter("en")).withColumn(
        "uid", visitor_id
    )


def with_event_details(keyed_requests: DataFrame, zone: str = UTC) -> DataFrame:
    """Add the remaining event columns to requests that already have the event key."""
    keyword_in_gid = (col("en") == SEARCH) & ~has_parameter("kw")
    return keyed_requests.withColumns(
        {
            "kw": when(keyword_in_gid, get_parameter("gid")).otherwise(
                get_parameter("kw")
            ),
            "gid": when(~keyword_in_gid, get_parameter("gid")),
            "event_date": day_of("access_time", zone),
            **{
                column: get_parameter(name)
                for column, name in COLUMN_TO_PARAMETER.items()
            },
        }
    )


def decode_events(lines: DataFrame, zone: str = UTC) -> DataFrame:
    """Return one event per valid line, without deduplicating."""
    return with_event_columns(filter_accepted(validate_lines(lines)), zone)


def expand_parameters(lines: DataFrame) -> DataFrame:
    """Return one row per `line_id` and decoded parameter name. Redelivered lines are deduplicated."""
    requests = (
        filter_accepted(parse_requests(lines))
        .select("line_id", "log_day", "query")
        .distinct()
    )
    parameters = explode_outer("params").alias("param_name", "param_value")
    return (
        query_string.with_parameter_map(requests, "params")
        .select("line_id", "log_day", parameters)
        .dropna()
    )


def _is_accepted() -> Column:
    return col("reject_reason").isNull()


def _parse_epoch_ms(seconds_col: str) -> Column:
    """Convert epoch seconds to milliseconds as a string, since a double would occasionally be off by 1 ms."""
    fraction = when(
        col(seconds_col).contains("."), substring_index(seconds_col, ".", -1)
    ).otherwise("")
    return concat(
        substring_index(seconds_col, ".", 1), rpad(fraction, 3, "0")
    ).try_cast("long")


def _with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier, so later filters do not re-evaluate them.

    Spark pushes a filter through a projection by inlining the projected expressions, which would parse each
    line many times. It does not push a filter through the generator that produces a column.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *passthrough_cols, inline(array(struct(*columns)))
    )
