"""Cleaning job that writes a second event store without bot traffic or duplicate beacons."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
    xxhash64,
)

from footfall.functions.events import is_event
from footfall.functions.numbers import floor_div
from footfall.functions.time import SECOND_MS
from footfall.operators.audience import detect_crawler_ips
from footfall.operators.selection import with_zone_metadata, get_time_zone
from footfall.operators.skew import skew_join, sieve, with_previous_value
from footfall.runtime import run_concurrently, materialize
from footfall.storage.event_store import EventStore
from footfall.storage.schemas import EVENTS, WriteLayout, TableSpec
from footfall.storage.warehouse import Warehouse
from footfall.vocabulary import PAGE_VIEW

QUARANTINE = replace(
    EVENTS,
    name="quarantine",
    ddl=f"{EVENTS.ddl}, reject_reason string",
    layout=WriteLayout.BALANCED,
)
CLEANING_METRICS = TableSpec(
    "cleaning_effect",
    "event_date date, pv_before bigint, pv_after bigint, uv_before bigint, uv_after bigint",
)

_BOT_USER_AGENT_PATTERN = "(?i)bot|spider|crawl"
_BEACON_DEDUP_COLUMNS = ("uid", "en", "sid", "gid", "kw", "url")


def clean_events(events: DataFrame, target: Warehouse) -> DataFrame:
    """Write valid events to the event store of `target` and rejected events to its quarantine table.

    Also write daily page view and visitor counts before and after cleaning. A rerun overwrites all three tables.
    Return all events with their `reject_reason`.
    """
    store = EventStore(target)
    quarantine = target.table(QUARANTINE)
    events_with_params = (
        events
        if "params" in events.columns
        else EVENTS.conform(events.withColumn("params", lit(None)))
    )
    flagged_events = materialize(
        with_reject_reason(events_with_params), "judged-events"
    )
    is_valid = col("reject_reason").isNull()
    run_concurrently(
        target.spark,
        lambda: store.replace_days(
            with_zone_metadata(flagged_events.filter(is_valid), get_time_zone(events)),
            store.table.partitions(),
        ),
        lambda: quarantine.replace(
            flagged_events.filter(~is_valid), quarantine.partitions()
        ),
        lambda: target.table(CLEANING_METRICS).replace(
            _compute_cleaning_metrics(flagged_events)
        ),
    )
    return flagged_events


def with_reject_reason(
    events: DataFrame, dedup_window_ms: int = SECOND_MS
) -> DataFrame:
    """Add a `reject_reason` column with the first matching reason, or null for valid events.

    `crawler_address` if the IP ever produced a crawler-like burst of views, `robot_agent` for a bot user agent, and
    `fired_twice` if an identical beacon, even a rejected one, occurred at most `dedup_window_ms` earlier.
    Full rows are shuffled only for candidate crawler or duplicate events.
    """
    crawler_ips = materialize(
        detect_crawler_ips(events).select("ip", lit(True).alias("is_crawler")),
        "crawlers",
    )
    candidates, non_candidates = _split_reject_candidates(
        events, crawler_ips, dedup_window_ms
    )
    with_sent_time = candidates.withColumn("sent_ms", col("access_time"))
    with_previous_time = with_previous_value(
        with_sent_time, _BEACON_DEDUP_COLUMNS, ["access_time"], "sent_ms"
    )
    reason = (
        when(col("is_crawler"), "crawler_address")
        .when(col("b_usa").rlike(_BOT_USER_AGENT_PATTERN), "robot_agent")
        .when(col("access_time") - col("previous") <= dedup_window_ms, "fired_twice")
    )
    with_crawler_flag = skew_join(
        with_previous_time,
        crawler_ips,
        "ip",
        spread_by="access_time",
        how="left",
        counted=candidates,
    )
    return with_crawler_flag.unionByName(
        non_candidates, allowMissingColumns=True
    ).select(*events.columns, reason.alias("reject_reason"))


def _split_reject_candidates(
    events: DataFrame, crawler_ips: DataFrame, dedup_window_ms: int
) -> tuple[DataFrame, DataFrame]:
    """Split events into reject candidates (possible crawler traffic or duplicate beacons) and all others.

    Each beacon is hashed with its time bucket, and also with the next bucket if that starts within `dedup_window_ms`,
    so duplicates within the window always share a hash.
    """
    access_time = col("access_time")
    bucket_ms = 4 * max(dedup_window_ms, 1)
    bucket_hashes = [
        xxhash64(*_BEACON_DEDUP_COLUMNS, floor_div(ts, bucket_ms))
        for ts in (access_time, access_time + dedup_window_ms)
    ]
    hash_counts = (
        events.select(explode(array_distinct(array(*bucket_hashes))).alias("hash"))
        .groupBy("hash")
        .count()
    )
    candidate_hashes = (
        hash_counts.filter(col("count") > 1)
        .select("hash")
        .union(crawler_ips.select(xxhash64("ip")))
    )
    candidates, non_candidates = sieve(
        events.filter(access_time.isNotNull()),
        [*bucket_hashes, xxhash64("ip")],
        candidate_hashes,
    )
    return materialize(candidates, "suspects"), non_candidates


def _compute_cleaning_metrics(flagged_events: DataFrame) -> DataFrame:
    is_valid = col("reject_reason").isNull()
    is_page_view = is_event(PAGE_VIEW)
    visitor_stats = flagged_events.groupBy("event_date", "uid").agg(
        count_if(is_page_view).alias("before"),
        count_if(is_page_view & is_valid).alias("after"),
        bool_or(is_valid).alias("stays"),
    )
    return visitor_stats.groupBy("event_date").agg(
        F.sum("before").alias("pv_before"),
        F.sum("after").alias("pv_after"),
        count("*").alias("uv_before"),
        count_if("stays").alias("uv_after"),
    )
