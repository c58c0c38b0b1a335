"""Parquet tables with atomic partition overwrites.

Overwriting Parquet in place deletes the old files before the new ones are committed, so a failure in between
loses data. Instead, Spark writes each change to a new directory, and a small JSON manifest then records which
directories are current::

    <table>/data/write=w<id>/<partition column>=<value>/*.parquet
    <table>/manifests/<version>.json

A failed write leaves the table unchanged, and a job can read the partitions it is overwriting. Each table
supports one writer at a time.
"""

from __future__ import annotations

import json
import time
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, struct

from footfall.files import Files
from footfall.runtime import cached
from footfall.storage.schemas import TableSpec

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_MAX_RETAINED_MANIFESTS = 10
_UNPARTITIONED_KEY = ""


@dataclass(frozen=True)
class Manifest:
    """A table snapshot: the current directories of each partition and the last committed batch ID."""

    version: int = 0
    last_batch: int = -1
    folders: dict[str, list[str]] = field(default_factory=dict)

    def without(self, partitions: Iterable[object]) -> dict[str, list[str]]:
        excluded = set(map(str, partitions))
        return {
            value: folders
            for value, folders in self.folders.items()
            if value not in excluded
        }


class ParquetTable:
    """A manifest-backed Parquet table stored under `path`.

    A long-running job deletes the directories it wrote once they have been unreferenced for
    `reader_grace_s` seconds. Directories from earlier runs are never deleted; `unused_folders` lists them.
    """

    reader_grace_s = 900

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._data = f"{path}/data"
        self._manifests = f"{path}/manifests"
        self._files = Files(spark, path)
        self._own_manifests: deque[str] = deque()
        self._own_writes: dict[str, float | None] = {}

    @property
    def last_batch(self) -> int:
        """The most recently committed batch ID, or -1 if no write has supplied one."""
        return self._manifest().last_batch

    def has_applied(self, batch_id: int) -> bool:
        """Return True if `batch_id` is the last committed batch. Older IDs raise, as Spark never replays them."""
        last_batch_id = self.last_batch
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.spec.name} is ahead of the stream's checkpoint; start in a new home folder"
            )
        return batch_id == last_batch_id

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes do not affect the result."""
        folders = self._manifest().folders
        selected = folders if partitions is None else set(map(str, partitions))
        paths = [
            f"{self._data}/{folder}"
            for value in sorted(selected)
            for folder in folders.get(value, ())
        ]
        if not paths:
            return self.spec.empty(self.spark)
        schema = self.spec.schema
        return (
            self.spark.read.schema(schema)
            .option("basePath", self._data)
            .parquet(*paths)
            .selectExpr(*schema.names)
        )

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        return sorted(self._manifest().folders)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[object] = (),
        batch_id: int | None = None,
    ) -> None:
        """Overwrite `partitions` and every partition in `df`. Listed partitions with no new rows are dropped."""
        base = self._manifest()
        self._commit(base, base.without(partitions) | self._write(df), batch_id)

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        dropping: Iterable[object] = (),
    ) -> None:
        """Append `df` and, in the same commit, drop the existing rows of the partitions in `dropping`."""
        base = self._manifest()
        retained = base.without(dropping)
        updated = {
            value: retained.get(value, []) + folders
            for value, folders in self._write(df).items()
        }
        self._commit(base, retained | updated, batch_id)

    def merge(
        self, df: DataFrame, merge_fn: MergeFunction, batch_id: int | None = None
    ) -> list:
        """Overwrite the partitions in `df` with `merge_fn(existing_df, df)` and return their partition values.

        An already committed `batch_id` leaves the table unchanged. `df` is evaluated exactly once either way,
        which a stateful stream needs in order to advance its state.
        """
        with cached(df):
            partitions = get_partition_values(
                df, self.spec.partition_by or lit(_UNPARTITIONED_KEY)
            )
            if partitions and (batch_id is None or not self.has_applied(batch_id)):
                self.replace(merge_fn(self.read(partitions), df), partitions, batch_id)
        return partitions

    def upsert(
        self, df: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()
    ) -> None:
        """Upsert `df` on `keys`, preserving the existing values of the `keep` columns on update."""

        def merge_rows(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            target_df = target_df.select(*keys, struct("*").alias("_stored"))
            source_df = self.spec.conform(source_df).select(
                *keys, struct("*").alias("_new")
            )
            latest = coalesce("_new", "_stored")
            earliest = coalesce("_stored", "_new")
            return target_df.join(source_df, list(keys), "full").select(
                *(
                    (earliest if name in keep else latest)[name].alias(name)
                    for name in self.spec.schema.names
                )
            )

        self.merge(df, merge_rows)

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted directories, for cleanup while no job is running."""
        referenced = {
            folder
            for folders in self._manifest().folders.values()
            for folder in folders
        }
        on_disk = (
            folder
            for name in self._files.names(self._data)
            for (folder,) in self._folders_of(name).values()
        )
        return [
            f"{self._data}/{folder}" for folder in on_disk if folder not in referenced
        ]

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        output_path = self._files.new_folder(self._data, "write=w")
        output_df = self.spec.arrange(df)
        output_df.write.parquet(
            output_path,
            partitionBy=self.spec.partition_by,
            compression=self.spec.compression,
        )
        write_id = output_path.rpartition("/")[2]
        self._own_writes[write_id] = None
        return self._folders_of(write_id)

    def _folders_of(self, write_id: str) -> dict[str, list[str]]:
        if self.spec.partition_by is None:
            return {_UNPARTITIONED_KEY: [write_id]}
        return {
            name.partition("=")[2]: [f"{write_id}/{name}"]
            for name in self._files.names(f"{self._data}/{write_id}")
        }

    def _manifest(self) -> Manifest:
        names = self._files.names(self._manifests)
        if not names:
            return Manifest()
        return Manifest(
            **json.loads(self._files.read_text(f"{self._manifests}/{names[-1]}"))
        )

    def _commit(
        self, base: Manifest, folders: dict[str, list[str]], batch_id: int | None
    ) -> None:
        if self._manifest().version != base.version:
            raise RuntimeError(
                f"another job changed {self.spec.name} during this write; run this one again"
            )
        manifest = Manifest(
            base.version + 1, base.last_batch if batch_id is None else batch_id, folders
        )
        path = f"{self._manifests}/{manifest.version:012d}.json"
        self._files.create_text(path, json.dumps(asdict(manifest)))
        self._own_manifests.append(path)
        self._remove_own_leftovers(manifest)

    def _remove_own_leftovers(self, manifest: Manifest) -> None:
        while len(self._own_manifests) > _MAX_RETAINED_MANIFESTS:
            self._files.discard(self._own_manifests.popleft())
        referenced = {
            folder.partition("/")[0]
            for folders in manifest.folders.values()
            for folder in folders
        }
        now = time.monotonic()
        for write_id in self._own_writes.keys() - referenced:
            unused_since = self._own_writes[write_id] = (
                self._own_writes[write_id] or now
            )
            if now - unused_since >= self.reader_grace_s:
                self._files.discard(f"{self._data}/{write_id}")
                del self._own_writes[write_id]


@dataclass(frozen=True)
class Warehouse:
    """A directory on shared storage with one Parquet table per subdirectory."""

    spark: SparkSession
    path: str

    def table(self, spec: TableSpec) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.path}/{spec.name}", spec)


def get_partition_values(df: DataFrame, column: Column | str) -> list:
    """Return the sorted distinct values of a partition column, one per partition that `df` would write to."""
    return sorted(value for (value,) in df.select(column).distinct().collect())
