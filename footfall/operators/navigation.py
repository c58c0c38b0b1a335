"""Page navigation metrics for sessions. A page is a URL without its query string and fragment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    when,
)

from footfall.functions.events import has_session_id, is_event, is_page_view_with_url
from footfall.functions.web import extract_page_url
from footfall.operators.skew import join_group_stats, with_previous_value
from footfall.runtime import materialize
from footfall.vocabulary import ORDER

VIEW_SORT_COLUMNS = ("access_time", "uid")


def page_views(events: DataFrame) -> DataFrame:
    """Filter to page view events that have a URL and add a `page` column."""
    return events.filter(is_page_view_with_url()).withColumn(
        "page", extract_page_url("url")
    )


def with_previous_view(views: DataFrame) -> DataFrame:
    """Return views that have a session id, adding `previous`: the page and time of the session's prior view, or null."""
    session_views = views.filter(has_session_id()).select(
        "sid", *VIEW_SORT_COLUMNS, struct("page", "access_time").alias("view")
    )
    return with_previous_value(
        session_views, ["sid"], VIEW_SORT_COLUMNS, "view"
    ).select("sid", *VIEW_SORT_COLUMNS, "view.page", "previous")


def compute_page_transitions(events: DataFrame) -> DataFrame:
    """Compute the count, share and mean dwell time of transitions between consecutive page views in a session."""
    transitions = materialize(
        with_previous_view(page_views(events))
        .filter(col("previous").isNotNull())
        .groupBy(col("previous.page").alias("from_page"), col("page").alias("to_page"))
        .agg(
            count("*").alias("moves"),
            avg(col("access_time") - col("previous.access_time")).alias("avg_stay_ms"),
        ),
        "page-moves",
    )
    outgoing_totals = transitions.groupBy("from_page").agg(
        F.sum("moves").alias("departures"), count("*").alias("targets")
    )
    return join_group_stats(
        transitions, outgoing_totals, ["from_page"], size="targets"
    ).select(
        "from_page",
        "to_page",
        "moves",
        (col("moves") / col("departures")).alias("move_share"),
        "avg_stay_ms",
    )


def compute_landing_exit_stats(events: DataFrame) -> DataFrame:
    """Count views, landings and exits per page, plus the sessions landing there that bounced or ordered.

    Events without a session id are excluded from all counts, including page views.
    """
    events = events.filter(has_session_id())
    view = when(
        is_page_view_with_url(),
        struct(*VIEW_SORT_COLUMNS, extract_page_url("url").alias("page")),
    )
    sessions = events.groupBy("sid").agg(
        array(F.min(view)["page"], F.max(view)["page"]).alias("ends"),
        (count("*") == 1).alias("bounced"),
        bool_or(is_event(ORDER)).alias("ordered"),
    )

    def count_landings(condition: Column) -> Column:
        return count_if((col("end") == 0) & condition)

    landing_exit_counts = (
        sessions.select("bounced", "ordered", posexplode("ends").alias("end", "page"))
        .groupBy("page")
        .agg(
            count_landings(lit(True)).alias("landings"),
            count_if(col("end") == 1).alias("exits"),
            count_landings(col("bounced")).alias("bounces"),
            count_landings(col("ordered")).alias("ordering_sessions"),
        )
    )
    return (
        page_views(events)
        .groupBy("page")
        .agg(count("*").alias("page_views"))
        .join(landing_exit_counts, "page", "left")
        .fillna(0)
    )
