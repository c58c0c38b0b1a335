"""Spark session helpers and shared scratch storage for intermediate tables."""

from __future__ import annotations

import functools
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from footfall.files import Files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A micro-batch uses more generated classes than the default codegen cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Collects cleanup callbacks for the intermediate tables written during a `materialize_and_clean_up` call.
_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def build_session(
    app_name: str = "footfall",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session tuned for the jobs. The jobs also run in any existing session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the current config of `spark` plus `settings`, leaving `spark` unchanged."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def rebind_to_session(rows: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind `rows` so it is planned with the config of `session`. A union inherits its left side's session."""
    return (
        session.range(1)
        .select()
        .filter("false")
        .unionByName(rows, allowMissingColumns=True)
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for stages AQE cannot size: the shuffle partitions if set, otherwise one per core."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors. It is deleted when the application exits."""
    fs, run_dir = _get_run_folder(spark, _get_shared_folder(spark))
    return fs.new_folder(run_dir, f"{label}-")


def materialize(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` to scratch storage and read them back.

    This truncates the lineage in a way that survives executor loss. Unlike caching, it also gives the
    optimizer accurate size statistics and enables column pruning for downstream reads. Filters on the
    `partition_by` column also benefit from partition pruning.
    """
    spark = rows.sparkSession
    fs, run_dir = _get_run_folder(spark, _get_shared_folder(spark))
    path = fs.new_folder(run_dir, f"{label}-")
    if cleanup_stack := _CLEANUP_STACK.get():
        cleanup_stack.callback(fs.discard, path)
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_clean_up(compute: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate tables it materialized.

    This lets a multi-step job free its scratch storage when it finishes or fails, rather than at application exit.
    Calls may be nested. Tables that `compute` materializes from other threads are not cleaned up.
    """
    with ExitStack() as cleanup_stack:
        token = _CLEANUP_STACK.set(cleanup_stack)
        try:
            result_df = compute()
        finally:
            _CLEANUP_STACK.reset(token)
        return materialize(result_df, label)


def materialize_with_metrics(
    rows: DataFrame, label: str, partition_by: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the aggregates in `metrics` in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, label, partition_by), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the `with` block, for reuse across multiple actions."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all of them, and re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="footfall-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


@functools.cache
def _get_run_folder(spark: SparkSession, shared_folder: str) -> tuple[Files, str]:
    fs = Files(spark, shared_folder)
    run_dir = fs.new_folder(shared_folder.rstrip("/"), "footfall-")
    fs.discard_on_exit(run_dir)
    return fs, run_dir
