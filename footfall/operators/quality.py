"""Data quality operators for raw logs: duplicates, rejected lines, late arrivals and parameter profiling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    expr,
    length,
    lit,
    struct,
    when,
)

from footfall.functions.events import is_event
from footfall.functions.time import day_of
from footfall.operators.geo import AddressRules
from footfall.operators.skew import with_running_total
from footfall.runtime import materialize
from footfall.vocabulary import EVENT_KEY, FIRST_VISIT, PAGE_VIEW

# Among beacons with the same key, deduplication keeps the one that sorts first by these columns.
DEDUP_ORDER_COLUMNS = ("ip", "sid", "b_n", "os_n", "kw", "gid")

# Reject reasons in validation order, mapped to the audit column that counts each one.
AUDIT_COLUMNS = {
    "blank": "blank_lines",
    "field_count": "bad_field_count",
    "bad_time": "bad_time",
    "bad_ip": "bad_ip",
    "bad_escape": "bad_escape",
    "no_uid": "no_uid",
    "no_en": "no_en",
}


def deduplicate_events(events: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one event per timestamp, visitor and event name, with the number of occurrences in `copies`.

    All values come from a single beacon, chosen deterministically regardless of input order.
    The `carry` columns come from the same beacon and break any remaining ties.
    """
    return (
        events.groupBy(*EVENT_KEY)
        .agg(
            F.min(struct(*DEDUP_ORDER_COLUMNS, *carry)).alias("winner"),
            F.count("*").alias("copies"),
        )
        .select(*EVENT_KEY, "winner.*", "copies")
    )


def audit_aggregates() -> dict[str, Column]:
    """Return aggregates that count validated lines: total, rejected, accepted and per reject reason."""
    reason = col("reject_reason")
    return {
        "input_count": F.count("*"),
        "rejected_count": F.count(reason),
        "output_count": count_if(reason.isNull()),
        **{column: count_if(reason == name) for name, column in AUDIT_COLUMNS.items()},
    }


def audit_lines(validated_lines: DataFrame) -> DataFrame:
    """Count the lines read, rejected for each reason, and accepted per `log_day`."""
    return validated_lines.groupBy("log_day").agg(
        *(count.alias(name) for name, count in audit_aggregates().items())
    )


def profile_parameters(parameters: DataFrame) -> DataFrame:
    """Return each parameter's line count, cardinality, maximum value length, and first and last day seen."""
    return parameters.groupBy("param_name").agg(
        F.count("*").alias("line_count"),
        count_distinct("param_value").alias("distinct_values"),
        F.max(length("param_value")).cast("long").alias("max_length"),
        F.min("log_day").alias("first_day"),
        F.max("log_day").alias("last_day"),
    )


def compute_arrival_delays(lines: DataFrame) -> DataFrame:
    """Summarize the delay from event time to arrival for accepted `lines`, per `log_day` and `feed`.

    The quantiles are exact. They are computed from a cumulative histogram of the delays, so no task ever holds
    all lines of a feed.
    """
    keys = ["log_day", "feed"]
    histogram = materialize(
        lines.groupBy(
            *keys, (col("received_ms") - col("access_time")).alias("delay")
        ).agg(
            F.count("*").alias("lines"),
            count_if(day_of("access_time") < col("log_day")).alias("earlier"),
            F.min("access_time").alias("oldest_ms"),
        ),
        "delays",
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(
                100 * col("running_total") >= percent * col("group_total"), col("delay")
            )
        )

    return (
        with_running_total(
            histogram, keys, position="delay", amount="lines", width=65_536
        )
        .groupBy(*keys)
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("earlier").alias("earlier_day_lines"),
            day_of(F.min("oldest_ms")).alias("oldest_event_date"),
            percentile(50).alias("median_delay_ms"),
            percentile(99).alias("p99_delay_ms"),
            F.max("delay").alias("max_delay_ms"),
        )
    )


def reconcile(events: DataFrame, ip_rules: AddressRules) -> DataFrame:
    """Compare metrics over all beacons (live) with those over deduplicated events (batch), per day and country.

    `ip` and `sid` determine every metric and come first in the deduplication order, so the other columns are
    dropped. The projected events are materialized to avoid parsing them again for the batch side.
    """
    dedup_keys = [*EVENT_KEY, "event_date"]
    live = materialize(events.select(*dedup_keys, "ip", "sid"), "live-events")
    batch = (
        live.groupBy(*dedup_keys)
        .agg(F.min(struct("ip", "sid")).alias("winner"))
        .select(*dedup_keys, "winner.*")
    )
    combined = live.withColumn("side", lit("live")).unionByName(
        batch.withColumn("side", lit("batch"))
    )

    def metric_aggregates(side: str) -> list[Column]:
        on_side = col("side") == side
        return [
            count_if(on_side & is_event(FIRST_VISIT)).alias(f"{side}_nu"),
            count_if(on_side & is_event(PAGE_VIEW)).alias(f"{side}_pv"),
            bool_or(on_side & col("sid").isNotNull()).cast("long").alias(f"{side}_sn"),
        ]

    metric_cols = [
        f"{side}_{metric}"
        for metric in ("nu", "pv", "sn")
        for side in ("live", "batch")
    ]
    return (
        ip_rules.locate(combined)
        .groupBy("event_date", "country", "sid")
        .agg(*metric_aggregates("live"), *metric_aggregates("batch"))
        .groupBy("event_date", "country")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
        .withColumn(
            "agrees",
            expr("live_nu = batch_nu AND live_pv = batch_pv AND live_sn = batch_sn"),
        )
    )
