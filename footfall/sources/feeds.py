"""Streaming sources that read lines from directories, Kafka and sockets.

Every reader returns a streaming DataFrame with at least `feed`, `received_ms` and `line`. Source offsets are
committed to the consuming job's checkpoint only after that job's write succeeds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, unix_millis
from pyspark.sql.types import StructType

from footfall.functions.time import day_of
from footfall.sources.dataset import SCHEMAS

STARTING_OFFSETS = ("earliest", "latest")
BYTES_PER_BATCH = 1 << 30


def union_feeds(feeds: Sequence[DataFrame]) -> DataFrame:
    """Union batch or streaming feeds by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, feeds)


def parquet_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType | str = SCHEMAS["access_log"],
    **options: object,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in `folder` or its immediate subdirectories."""
    return spark.readStream.schema(schema).options(**options).parquet(f"{folder}/*")


def text_feed(
    spark: SparkSession, folder: str, feed: int = 0, **options: object
) -> DataFrame:
    """Stream lines from text files as they arrive in `folder`, using the file modification time as `received_ms`."""
    lines = spark.readStream.options(**options).text(folder, recursiveFileLookup=True)
    received_ms = unix_millis("_metadata.file_modification_time")
    return _to_log_schema(
        lines, line_id=lit(None), feed=lit(feed), received_ms=received_ms
    )


def build_spool_options(bytes_per_batch: int = BYTES_PER_BATCH) -> dict[str, object]:
    """Build file source options that process a backlog in bounded batches and skip files that have since expired."""
    return {"maxBytesPerTrigger": bytes_per_batch, "ignoreMissingFiles": True}


def read_kafka_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Stream lines from Kafka using options from `build_kafka_options`. Requires the connector on the classpath."""
    return parse_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def build_kafka_options(
    servers: str,
    topics: Sequence[str],
    starting_offsets: str = "latest",
    lines_per_batch: int | None = None,
    client: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Build Kafka source options that resume from checkpointed offsets, or otherwise from `starting_offsets`.

    If offsets have expired, reading skips to the earliest available offset.
    `client` holds Kafka consumer properties, such as `group.id` or `security.protocol`.
    """
    if starting_offsets not in STARTING_OFFSETS:
        raise ValueError(
            f"start must be one of {STARTING_OFFSETS}, not {starting_offsets!r}"
        )
    options = {
        **{f"kafka.{name}": value for name, value in (client or {}).items()},
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "false",
    }
    return options | (
        {"maxOffsetsPerTrigger": str(lines_per_batch)} if lines_per_batch else {}
    )


def parse_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the log schema, mapping the partition to `feed` and the offset to `line_id`."""
    return _to_log_schema(
        records,
        line_id=col("offset"),
        feed=col("partition"),
        received_ms=unix_millis("timestamp"),
    )


def read_socket_stream(
    spark: SparkSession, host: str, port: int, feed: int = 0
) -> DataFrame:
    """Stream lines from a TCP server; combine several with `union_feeds`. Data lost in a crash cannot be replayed."""
    lines = spark.readStream.load(
        format="socket", host=host, port=port, includeTimestamp=True
    )
    return _to_log_schema(
        lines, line_id=lit(None), feed=lit(feed), received_ms=unix_millis("timestamp")
    )


def _to_log_schema(
    df: DataFrame, line_id: Column, feed: Column, received_ms: Column
) -> DataFrame:
    return df.select(
        line_id.cast("long").alias("line_id"),
        feed.alias("feed"),
        received_ms.alias("received_ms"),
        day_of(received_ms).alias("log_day"),
        make_valid_utf8(col("value").cast("string")).alias("line"),
    )
