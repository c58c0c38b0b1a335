"""Attribution of outcomes to the events that led to them, using as-of joins to avoid a many-to-many join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
)

from footfall.functions.events import (
    has_session_id,
    is_cart_addition,
    is_event,
    is_search,
)
from footfall.functions.text import normalize_keyword
from footfall.functions.time import DAY_MS, MINUTE_MS
from footfall.functions.web import extract_host
from footfall.operators.skew import with_previous_value
from footfall.vocabulary import ORDER, PAGE_VIEW, PAYMENT, SEARCH

DIRECT = "(direct)"
PAYMENT_WINDOW_MS = 30 * MINUTE_MS


def attribute_carts_to_searches(events: DataFrame) -> DataFrame:
    """Count searches, attributed cart additions and converting searches per keyword.

    Each cart addition is attributed to the latest search at or before it in the same session.
    """
    search = when(
        is_event(SEARCH),
        struct("access_time", "uid", normalize_keyword("kw").alias("keyword")),
    )
    searches_and_carts = events.filter(
        has_session_id() & (is_search() | is_cart_addition())
    ).select(
        "sid",
        "access_time",
        "uid",
        (~is_event(SEARCH)).alias("is_cart"),
        search.alias("search"),
    )
    return (
        with_previous_value(
            searches_and_carts, ["sid"], ["access_time", "is_cart", "uid"], "search"
        )
        .select(coalesce("search", "previous").alias("search"), "is_cart")
        .filter(col("search").isNotNull())
        .groupBy("search.access_time", "search.uid", "search.keyword")
        .agg(count_if("is_cart").alias("carts"))
        .groupBy("keyword")
        .agg(
            count("*").alias("searches"),
            F.sum("carts").alias("carts"),
            count_if(col("carts") > 0).alias("converting_searches"),
        )
    )


def attribute_payments_to_sources(
    events: DataFrame, own_host: str, lookback_ms: int = 7 * DAY_MS
) -> DataFrame:
    """Count payments and payers per day and external referrer, using last-touch attribution within `lookback_ms`."""
    host = extract_host("referrer")
    is_touch = is_event(PAGE_VIEW) & ~host.isin("", own_host)
    touches_and_payments = events.filter(is_event(PAYMENT) | is_touch).select(
        "uid",
        "access_time",
        "event_date",
        is_event(PAYMENT).alias("is_payment"),
        when(is_event(PAGE_VIEW), struct("access_time", host.alias("host"))).alias(
            "touch"
        ),
    )
    is_within_lookback = col("access_time") - col("previous.access_time") <= lookback_ms
    return (
        with_previous_value(
            touches_and_payments, ["uid"], ["access_time", "is_payment"], "touch"
        )
        .filter("is_payment")
        .groupBy(
            "event_date",
            when(is_within_lookback, col("previous.host"))
            .otherwise(DIRECT)
            .alias("source_host"),
        )
        .agg(count("*").alias("payments"), count_distinct("uid").alias("payers"))
    )


def match_orders_to_payments(
    events: DataFrame, window_ms: int = PAYMENT_WINDOW_MS
) -> DataFrame:
    """Return each order with `paid_ms`, the visitor's earliest payment for that product within `window_ms`, or null.

    One payment may match several orders. Rows are sorted by descending time, so the next payment is the previous value.
    """
    orders_and_payments = events.filter(is_event(ORDER, PAYMENT)).select(
        "uid",
        "gid",
        (-col("access_time")).alias("backwards_ms"),
        is_event(ORDER).alias("is_order"),
        when(is_event(PAYMENT), col("access_time")).alias("payment_ms"),
    )
    order_ms = -col("backwards_ms")
    payment_ms = col("previous")
    paid_ms = when(payment_ms - order_ms <= window_ms, payment_ms)
    return (
        with_previous_value(
            orders_and_payments,
            ["uid", "gid"],
            ["backwards_ms", "is_order"],
            "payment_ms",
        )
        .filter("is_order")
        .select("uid", "gid", order_ms.alias("order_ms"), paid_ms.alias("paid_ms"))
    )
