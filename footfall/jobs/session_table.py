"""A persistent session table, updated incrementally by merging in new events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, when

from footfall.functions.time import day_of
from footfall.operators.sessions import span_merge_aggregates, compute_session_spans
from footfall.runtime import materialize_with_metrics
from footfall.storage.schemas import WriteLayout, TableSpec
from footfall.storage.warehouse import Warehouse
from footfall.vocabulary import EVENT_KEY

SESSIONS = TableSpec(
    "sessions",
    "sid string, start_ms bigint, end_ms bigint, event_count bigint, page_views bigint, merge_no int",
    partition_by="merge_no",
    layout=WriteLayout.AS_GIVEN,
)
COUNTED_EVENTS = TableSpec(
    "sessions_counted_events",
    "access_time bigint, uid string, en string, sid string, merge_no int, event_date date",
    partition_by="event_date",
)


class SessionTable:
    """Sessions keyed by `sid`, stored as per-merge partial aggregates, with a ledger of processed events.

    A merge reads only the ledger partitions for its events' dates and never reads stored sessions. It appends new
    events to the ledger, then commits their aggregates. If it fails between the two writes, the next merge reuses
    its merge number and ledger entries, so neither a retry nor overlapping input double-counts an event.
    """

    def __init__(self, warehouse: Warehouse):
        self._parts = warehouse.table(SESSIONS)
        self._ledger = warehouse.table(COUNTED_EVENTS)

    def merge(self, events: DataFrame) -> int:
        """Merge in the unprocessed `events` and return the merge number. The input must be deduplicated."""
        merge_no = self._parts.last_batch + 1
        was_interrupted = self._ledger.last_batch == merge_no
        merge_no_col = lit(merge_no).alias("merge_no")
        entries, metrics = materialize_with_metrics(
            events.select(
                *EVENT_KEY,
                "sid",
                merge_no_col,
                day_of("access_time").alias("event_date")
            ),
            "new-events",
            days=collect_set("event_date"),
        )
        self._ledger.append(
            entries.join(
                self._ledger.read(metrics["days"]), list(EVENT_KEY), "left_anti"
            ),
            merge_no,
        )
        new_events = self._ledger.read(
            None if was_interrupted else metrics["days"]
        ).filter(col("merge_no") == merge_no)
        self._parts.append(
            compute_session_spans(new_events).select("*", merge_no_col), merge_no
        )
        return merge_no

    def read(self, since_merge: int = 0) -> DataFrame:
        """Return all sessions, with `merge_action` showing how each changed in merge `since_merge` or later."""
        action = (
            when(F.min("merge_no") >= since_merge, "inserted")
            .when(F.max("merge_no") >= since_merge, "updated")
            .otherwise("kept")
        )
        return (
            self._parts.read()
            .groupBy("sid")
            .agg(*span_merge_aggregates(), action.alias("merge_action"))
        )
