"""Replay stored log lines through a streaming job to backfill its tables or test it on historical traffic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from footfall.files import Files
from footfall.functions.numbers import floor_div
from footfall.runtime import new_scratch_path
from footfall.sources import feeds
from footfall.streaming.job import LiveJob

_MIN_ROWS_PER_FILE = 2000


class StreamReplay:
    """A single-use replay of stored rows, split into `deliveries` batches by arrival time (`received_ms`).

    With `by_feed`, each feed gets its own directory and stream, simulating multiple log collectors.
    """

    def __init__(self, df: DataFrame, deliveries: int = 2, by_feed: bool = False):
        self._spark = df.sparkSession
        self._schema = df.schema
        self._folder = new_scratch_path(self._spark, "recording")
        self._files = Files(self._spark, self._folder)

        stats = df.agg(count("*"), F.min("received_ms"), F.max("received_ms")).first()
        row_count, min_ms, max_ms = (value or 0 for value in stats)
        partition_columns = {
            "delivery": floor_div(
                col("received_ms") - min_ms, (max_ms - min_ms) // deliveries + 1
            ),
            "source": col("feed") if by_feed else lit(0),
        }
        # Write enough files to keep every core busy parsing in each batch.
        file_count = deliveries * self._spark.sparkContext.defaultParallelism
        rows_per_file = max(row_count // file_count + 1, _MIN_ROWS_PER_FILE)
        writer = df.withColumns(partition_columns).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.parquet(f"{self._folder}/pending", partitionBy=list(partition_columns))

    def play(
        self, job: LiveJob, read_feed: Callable[[str], DataFrame] | None = None
    ) -> DataFrame:
        """Replay the batches in order and return the job's result.

        The job stops after each batch and restarts from its checkpoint for the next. `read_feed` creates
        a streaming DataFrame from a feed's directory.
        """
        read_feed = read_feed or (
            lambda folder: feeds.parquet_feed(self._spark, folder, self._schema)
        )
        staging_dir = f"{self._folder}/pending"
        input_dir = f"{self._folder}/inbox"
        deliveries = {
            index: self._numbers(f"{staging_dir}/delivery={index}")
            for index in self._numbers(staging_dir)
        }
        all_sources = sorted(
            {source for sources in deliveries.values() for source in sources}
        ) or [0]
        lines = feeds.union_feeds(
            [read_feed(f"{input_dir}/{source}") for source in all_sources]
        )

        for index, sources in (deliveries or {0: []}).items():
            for source in sources:
                self._files.move(
                    f"{staging_dir}/delivery={index}/source={source}",
                    f"{input_dir}/{source}/{index}",
                )
            job.catch_up(lines)
        return job.result()

    def _numbers(self, folder: str) -> list[int]:
        return sorted(int(name.partition("=")[2]) for name in self._files.names(folder))
