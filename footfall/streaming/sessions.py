"""Streaming sessionization based on each visitor's inactivity gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, explode, lit, sequence, when

from footfall.functions.numbers import floor_div
from footfall.functions.time import HOUR_MS
from footfall.operators import sessions
from footfall.operators.parsing import decode_events
from footfall.runtime import cached
from footfall.storage.batch_log import BatchLog
from footfall.storage.schemas import TableSpec
from footfall.storage.warehouse import Warehouse, get_partition_values
from footfall.streaming.job import ForeachBatchJob

VISITOR_SESSIONS = TableSpec(
    "visitor_sessions",
    "uid string, start_ms bigint, end_ms bigint, event_count bigint, page_views bigint, sign int, slot bigint",
    partition_by="slot",
)
_SESSION_COLUMNS = ["uid", "start_ms", "end_ms", "event_count", "page_views"]

# Time bucket widths grow exponentially: 1 hour, 32 hours, and so on up to thousands of years.
_BUCKET_WIDTHS_MS = [HOUR_MS * 32**level for level in range(6)]


class VisitorSessions(ForeachBatchJob):
    """Maintains a sessions table in which events arriving days late can still extend or merge sessions.

    Spark's session windows must either drop such events or re-emit every session in every batch. Instead, the
    table holds the state as a changelog: each micro-batch appends new sessions with `sign` 1 and retracts
    superseded ones with -1. Sessions are partitioned by the time bucket (`slot`) of their start, using the
    smallest width that covers their duration, so finding even a months-long session scans only a few partitions.
    """

    def __init__(self, home: Warehouse, gap_ms: int = sessions.SESSION_GAP_MS):
        super().__init__(home)
        self._gap_ms = gap_ms
        self._changes = BatchLog(home, VISITOR_SESSIONS)

    def transform(self, lines: DataFrame) -> DataFrame:
        return decode_events(lines).select("uid", "access_time", "en")

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            sessions.aggregate_time_buckets(batch_df, self._gap_ms).drop("tick")
        ) as spans:
            candidates = self._changes.read(
                get_partition_values(spans, explode(self._slots_in_reach()))
            )
            old_df = _compute_net_changes(
                candidates.join(spans.select("uid"), "uid", "left_semi")
            ).drop("sign")
            new_df = sessions.sessionize_spans(old_df.unionByName(spans), self._gap_ms)
            changes = _compute_net_changes(
                new_df.withColumn("sign", lit(1)).unionByName(
                    old_df.withColumn("sign", lit(-1))
                )
            )
            self._changes.append(
                changes.withColumn("slot", _session_bucket_id()), batch_id
            )

    def result(self) -> DataFrame:
        return _compute_net_changes(self._changes.read()).drop("sign")

    def _slots_in_reach(self) -> Column:
        """Return the IDs of the buckets that may hold a session within one inactivity gap of a span.

        Such a session can start up to one bucket width before that range.
        """
        lower = col("start_ms") - self._gap_ms
        upper = col("end_ms") + self._gap_ms
        step = lit(len(_BUCKET_WIDTHS_MS))
        return concat(
            *(
                sequence(
                    _bucket_id(lower - width, width), _bucket_id(upper, width), step
                )
                for width in _BUCKET_WIDTHS_MS
            )
        )


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(*_SESSION_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )


def _bucket_id(timestamp_ms: Column | str, width: int) -> Column:
    return floor_div(timestamp_ms, width) * len(
        _BUCKET_WIDTHS_MS
    ) + _BUCKET_WIDTHS_MS.index(width)


def _session_bucket_id() -> Column:
    duration_ms = col("end_ms") - col("start_ms")
    return coalesce(
        *(
            when(duration_ms <= width, _bucket_id("start_ms", width))
            for width in _BUCKET_WIDTHS_MS
        )
    )
