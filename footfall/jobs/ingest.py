"""Daily ingest job that loads date-partitioned raw logs into the event store."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql.functions import col, collect_set, when

from footfall.functions.time import UTC, day_of
from footfall.operators import parsing
from footfall.operators.geo import AddressRules
from footfall.operators.quality import AUDIT_COLUMNS, audit_aggregates
from footfall.runtime import (
    run_concurrently,
    materialize_with_metrics,
    rebind_to_session,
    clone_session,
)
from footfall.sources.logs import parse_days, read_day_logs
from footfall.storage.event_store import (
    EventStore,
    deduplicate_requests,
    to_store_schema,
)
from footfall.storage.schemas import REJECTED_LINES
from footfall.storage.warehouse import Warehouse
from footfall.vocabulary import EVENT_KEY

log = logging.getLogger(__name__)

# Each task writes accepted and rejected lines concurrently. Spark falls back to sorting if open writers hit this limit.
_VALIDATION_SPARK_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


@dataclass(frozen=True)
class IngestReport:
    """Line counts and event dates for one ingest run. `output_count` is measured before deduplication."""

    input_count: int
    rejected_count: int
    output_count: int
    rejected_by_reason: dict[str, int]
    event_days: list[date]


def ingest_days(
    warehouse: Warehouse,
    log_root: str,
    days: Iterable[date | str],
    rules: AddressRules,
    zone: str = UTC,
    log_format: str = "text",
) -> IngestReport:
    """Load the logs for `days` into the warehouse's event store, and write rejected lines to a separate table.

    Logs may contain late-arriving events, so the partitions to rewrite are chosen by event date, not by log
    directory date. The store is updated in a single commit, and reloading the same days is idempotent.
    """
    days = parse_days(days)
    validation_spark = clone_session(warehouse.spark, _VALIDATION_SPARK_CONF)
    lines = parsing.validate_lines(
        read_day_logs(validation_spark, log_root, days, log_format)
    )
    store = EventStore(warehouse)
    store.claim_zone(zone)
    is_rejected = col("reject_reason").isNotNull()

    # Read and validate the logs once, collecting the counts and event dates in the same pass.
    validated_lines, metrics = materialize_with_metrics(
        lines.select(
            "log_day",
            "reject_reason",
            when(is_rejected, col("line")).alias("line"),
            "ip",
            "access_time",
            "query",
        ).withColumns(
            {
                "event_date": when(~is_rejected, day_of("access_time", zone)),
                "rejected": is_rejected,
            }
        ),
        "checked-lines",
        partition_by="rejected",
        event_days=collect_set("event_date"),
        **audit_aggregates(),
    )
    report = IngestReport(
        input_count=metrics["input_count"],
        rejected_count=metrics["rejected_count"],
        output_count=metrics["output_count"],
        rejected_by_reason={
            reason: metrics[column] for reason, column in AUDIT_COLUMNS.items()
        },
        event_days=sorted(metrics["event_days"]),
    )

    validated_lines = rebind_to_session(validated_lines, warehouse.spark)
    requests = parsing.filter_accepted(validated_lines.filter("NOT rejected"))
    beacons = parsing.with_event_columns(requests, zone)
    events = to_store_schema(
        deduplicate_requests(beacons, report.output_count), rules, zone
    )
    # Use the materialized event_date so the merge's date filter is pushed down to the scan and skips other days.
    merge_keys = (
        parsing.with_event_key(requests).select(*EVENT_KEY, "event_date").distinct()
    )
    run_concurrently(
        warehouse.spark,
        lambda: store.merge(events, merge_keys, report.event_days),
        lambda: warehouse.table(REJECTED_LINES).replace(
            validated_lines.filter("rejected"), days
        ),
    )
    log.info(
        "lines: %(input_count)d read, %(rejected_count)d rejected, %(output_count)d loaded",
        metrics,
    )
    return report
