"""Append-only Parquet tables for streaming jobs: `<table>/data/<partition column>=<value>/batch=<number>`."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from footfall.files import Files
from footfall.storage.schemas import TableSpec
from footfall.storage.warehouse import Warehouse


class BatchLog:
    """An append-only table. Write cost scales with batch size and read cost with the partitions read, not job age."""

    def __init__(self, home: Warehouse, spec: TableSpec):
        self._spark, self._spec = home.spark, spec
        self._path = f"{home.path}/{spec.name}"
        self._data, self._progress = f"{self._path}/data", f"{self._path}/last-batch"
        self._files = Files(home.spark, self._path)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch atomically. Replaying it with the same rows only adds the missing partitions."""
        last_batch_id = self._last_batch()
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self._spec.name} is ahead of the stream's checkpoint; start in a new home folder"
            )
        if batch_id == last_batch_id:
            return
        staging_dir = self._files.new_folder(self._path, "pending-")
        self._spec.arrange(df).write.parquet(
            staging_dir, partitionBy=self._spec.partition_by
        )
        for partition in self._files.names(staging_dir):
            target_dir = f"{self._data}/{partition}/batch={batch_id}"
            if not self._files.exists(target_dir):
                self._files.move(f"{staging_dir}/{partition}", target_dir)
        self._files.discard(staging_dir)
        self._files.replace_text(self._progress, str(batch_id))

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read all committed batches, optionally restricted to `partitions`."""
        paths = [self._data]
        if partitions is not None:
            paths = [
                f"{self._data}/{self._spec.partition_by}={value}"
                for value in partitions
            ]
        if not (paths := list(filter(self._files.exists, paths))):
            return self._spec.empty(self._spark)
        is_committed = col("batch") <= self._last_batch()
        reader = self._spark.read.schema(f"{self._spec.ddl}, batch bigint").option(
            "basePath", self._data
        )
        return (
            reader.parquet(*paths).filter(is_committed).select(*self._spec.schema.names)
        )

    def _last_batch(self) -> int:
        return (
            int(self._files.read_text(self._progress))
            if self._files.exists(self._progress)
            else -1
        )
