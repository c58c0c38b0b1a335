"""Streaming jobs that ingest raw log lines and parsed events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from footfall.files import Files
from footfall.functions.time import UTC
from footfall.operators.geo import AddressRules
from footfall.operators.parsing import decode_events
from footfall.sources.dataset import SCHEMAS
from footfall.sources.logs import write_day_logs
from footfall.storage.event_store import (
    EventStore,
    repartition_by_hour,
    to_store_schema,
)
from footfall.storage.schemas import TableSpec
from footfall.storage.warehouse import Warehouse
from footfall.streaming.job import LiveJob, ForeachBatchJob
from footfall.vocabulary import EVENT_KEY

LINES = TableSpec("lines", SCHEMAS["access_log"], partition_by="log_day")
GEO_ENRICHED_EVENTS = TableSpec(
    "located_events",
    "line_id bigint, access_time bigint, event_date date, uid string, sid string, en string, country string, "
    "province string, city string",
    partition_by="event_date",
)


class LineSink(LiveJob):
    """Appends a stream to a Parquet table with exactly-once semantics."""

    spec = LINES

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        df = self.spec.conform(self.transform(lines))
        return (
            df.writeStream.format("parquet")
            .partitionBy(self.spec.partition_by)
            .option("path", self._path)
        )

    def result(self) -> DataFrame:
        return self.spec.conform(
            self.home.spark.read.schema(self.spec.ddl).parquet(self._path)
        )

    @property
    def _path(self) -> str:
        return f"{self.home.path}/{self.spec.name}"


class LocatedEvents(LineSink):
    """Parses and geolocates valid log lines. Duplicates are kept, and malformed lines never fail the stream."""

    spec = GEO_ENRICHED_EVENTS

    def __init__(self, home: Warehouse, rules: AddressRules, zone: str = UTC):
        super().__init__(home)
        self._rules, self._zone = rules, zone

    def transform(self, lines: DataFrame) -> DataFrame:
        return self._rules.locate(decode_events(lines, self._zone))


class LogArchive(ForeachBatchJob):
    """Archives raw rows in `yyyy/MM/dd` directories by `log_day`, for the daily ingest to read."""

    def __init__(self, home: Warehouse):
        super().__init__(home)
        self.root = f"{home.path}/logs"

    def transform(self, lines: DataFrame) -> DataFrame:
        return LINES.conform(lines)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        write_day_logs(
            batch_df, self.root, delivery=f"batch-{batch_id:010d}", log_format="parquet"
        )

    def result(self) -> DataFrame:
        spark = self.home.spark
        if not Files(spark, self.root).exists(self.root):
            return LINES.empty(spark)
        return spark.read.schema(LINES.ddl).parquet(self.root, recursiveFileLookup=True)


class ContinuousIngest(ForeachBatchJob):
    """Writes deduplicated events to the event store, regardless of how late duplicates arrive.

    Seen keys are kept in Spark's on-disk state store, so a micro-batch only appends and never reads stored events.
    Each micro-batch writes its own files; `compact-events` compacts them for completed days.
    """

    def __init__(
        self, home: Warehouse, rules: AddressRules | None = None, zone: str = UTC
    ):
        super().__init__(home)
        self._rules, self._zone = rules, zone
        self._store = EventStore(home)
        self._store.claim_zone(zone)

    def transform(self, lines: DataFrame) -> DataFrame:
        return (
            decode_events(lines, self._zone)
            .select(*EVENT_KEY, "ip", "query")
            .dropDuplicates(list(EVENT_KEY))
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._store.table.has_applied(batch_id):
            # Force evaluation: the state store only advances when the batch is consumed.
            batch_df.count()
        else:
            self._store.table.append(
                to_store_schema(repartition_by_hour(batch_df), self._rules, self._zone),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self._store.read()
