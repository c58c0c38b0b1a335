"""Cluster utilities for the corpus operators: session configuration and shipping this package to executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable
from pathlib import Path
from typing import Iterator
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import footfall
from footfall.files import Files
from footfall.llm.batches import iter_text_slices
from footfall.runtime import new_scratch_path, clone_session

_JOIN_SESSION_CONF = {
    # Force AQE to split skewed partitions when joining two materialized tables, regardless of the caller's config.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every step materializes its output, so its shuffle files are never reused.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()


def create_join_session(spark: SparkSession) -> SparkSession:
    """Create a session tuned for joins. Avoid Python UDFs in it, since each session starts its own Python workers."""
    return clone_session(spark, _JOIN_SESSION_CONF)


def slice_udf(
    spark: SparkSession, return_type: str, func: Callable[[pa.Array], pa.Array]
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to slices of a string or binary column, to bound memory usage."""
    ship_package(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, iter_text_slices(batches))

    apply.__name__ = func.__name__
    return arrow_udf(apply, return_type)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the Python workers, so it only needs to be installed where jobs are submitted."""
    package_dir = Path(footfall.__file__).parent
    buffer = io.BytesIO()
    # If the package is not a directory, it was imported from an archive that Spark already distributes.
    if spark.sparkContext in _CONTEXTS_WITH_PACKAGE or not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    path = f"{new_scratch_path(spark, 'package')}.zip"
    Files(spark, path).create_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)
