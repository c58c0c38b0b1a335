"""Base classes for streaming jobs, covering checkpoint and table locations and query startup."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.runtime import get_parallelism
from footfall.storage.warehouse import Warehouse

# RocksDB keeps state off the JVM heap, and changelog checkpointing uploads only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = threading.Lock()


class LiveJob(ABC):
    """A streaming query whose checkpoint and tables are stored under `home`, on shared storage.

    The job starts from scratch in an empty directory and otherwise resumes from its checkpoint. Spark commits a
    batch only after it has been written, so a batch may be replayed; every job's writes are idempotent.

    `state_partitions` cannot be changed after the first run, so size it for the expected traffic. It defaults
    to the session's number of shuffle partitions, falling back to one per core.
    """

    interval = "5 seconds"
    state_partitions: int | None = None

    def __init__(self, home: Warehouse):
        self.home = home

    @abstractmethod
    def writer(self, lines: DataFrame) -> DataStreamWriter:
        """Build the stream writer, including its sink, for a stream of log lines."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that processes one micro-batch of `lines` per `interval` until stopped."""
        return self._start(lines, processingTime=interval or self.interval)

    def catch_up(self, lines: DataFrame) -> StreamingQuery:
        """Process all available data and return the query once it has terminated."""
        query = self._start(lines, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return query

    def _start(self, lines: DataFrame, **trigger: object) -> StreamingQuery:
        writer = (
            self.writer(lines)
            .option("checkpointLocation", f"{self.home.path}/checkpoint")
            .trigger(**trigger)
        )
        with _apply_stream_settings(lines.sparkSession, self.state_partitions):
            return writer.start()


class ForeachBatchJob(LiveJob):
    """A streaming job that applies each micro-batch to its tables using `foreachBatch`."""

    @abstractmethod
    def transform(self, lines: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations run in update mode and emit only changed rows."""

    @abstractmethod
    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream to the tables."""

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return (
            self.transform(lines)
            .writeStream.outputMode("update")
            .foreachBatch(self.publish)
        )


@contextmanager
def _apply_stream_settings(
    spark: SparkSession, state_partitions: int | None
) -> Iterator[None]:
    """Temporarily set the configs a query copies at startup. User-set state store configs take precedence."""
    with _QUERY_START_LOCK:
        settings = {
            key: value
            for key, value in STATE_STORE_SETTINGS.items()
            if spark.conf.get(key, None) is None
        }
        settings["spark.sql.shuffle.partitions"] = str(
            state_partitions or get_parallelism(spark)
        )
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
