"""Report queries for stored tasks. Each accepts optional `task_ids` and defaults to all valid tasks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.reports import (
    TaskReports,
    write_reports,
    compute_control_totals,
    record_invalid_tasks,
)
from footfall.operators.selection import REPORT_COLUMNS
from footfall.operators.tasks import Tasks, load_tasks
from footfall.plans.ingest import load_logs
from footfall.plans.workspace import create_scratch_warehouse
from footfall.sources import dataset
from footfall.storage.schemas import AREA_TOP_PRODUCTS

TaskIds = Iterable[int | str] | None


def run_task_reports(
    spark: SparkSession, data_dir: str, task_ids: TaskIds = None
) -> DataFrame:
    """Write all reports for the tasks and return each report's row count and control total."""
    reports = _build_task_reports(
        spark, data_dir, task_ids, dataset.goods(spark, data_dir)
    )
    warehouse = create_scratch_warehouse(spark)
    record_invalid_tasks(reports.tasks, warehouse)
    return compute_control_totals(reports.tasks, write_reports(reports, warehouse))


def area_top3_products(
    spark: SparkSession, data_dir: str, task_ids: TaskIds = None
) -> DataFrame:
    """Return the top three products per province by add-to-cart count, with the originating cities."""
    return _publish_report(
        spark, _build_task_reports(spark, data_dir, task_ids), "area_top3_products"
    )


def session_aggr_stat(
    spark: SparkSession, data_dir: str, task_ids: TaskIds = None
) -> DataFrame:
    """Return the session count and the share of sessions in nine duration buckets and six depth buckets."""
    return _publish_report(
        spark, _build_task_reports(spark, data_dir, task_ids), "session_aggr_stat"
    )


def top5_categories(
    spark: SparkSession, data_dir: str, task_ids: TaskIds = None
) -> DataFrame:
    """Return the top five categories, ranked by click count, then by cart, order and payment counts."""
    return _publish_report(
        spark,
        _build_task_reports(spark, data_dir, task_ids, dataset.goods(spark, data_dir)),
        "top5_categories",
    )


def session_averages(
    spark: SparkSession, data_dir: str, task_ids: TaskIds = None
) -> DataFrame:
    """Return the average session duration and depth."""
    return _build_task_reports(spark, data_dir, task_ids).session_averages()


def daily_new_users(
    spark: SparkSession, data_dir: str, task_ids: TaskIds = None
) -> DataFrame:
    """Count first-visit beacons per day."""
    return _build_task_reports(spark, data_dir, task_ids).daily_new_users()


def province_uv(
    spark: SparkSession, data_dir: str, task_ids: TaskIds = None
) -> DataFrame:
    """Count unique visitors per province over each task's full time range."""
    return _build_task_reports(spark, data_dir, task_ids).province_uv()


def daily_browser_uv(
    spark: SparkSession, data_dir: str, task_ids: TaskIds = None
) -> DataFrame:
    """Count unique visitors per day and browser."""
    return _build_task_reports(spark, data_dir, task_ids).daily_browser_uv()


def events_for_tasks(
    spark: SparkSession, data_dir: str, task_ids: TaskIds = None
) -> DataFrame:
    """Return the events within each task's time range."""
    return (
        _load_report_tasks(spark, data_dir, task_ids)
        .events(dataset.events(spark, data_dir))
        .select("task_id", *REPORT_COLUMNS)
    )


def replace_task_result(
    spark: SparkSession, data_dir: str, task_ids: TaskIds = None
) -> DataFrame:
    """Rerun the product report against a table seeded with prior results and return the full updated table."""
    warehouse = create_scratch_warehouse(spark)
    results_table = warehouse.table(AREA_TOP_PRODUCTS)
    results_table.append(dataset.table(spark, data_dir, "prior_area_products"))
    write_reports(
        _build_task_reports(spark, data_dir, task_ids),
        warehouse,
        ["area_top3_products"],
    )
    return results_table.read()


def ingest_and_report(
    spark: SparkSession, data_dir: str, task_ids: TaskIds = None
) -> DataFrame:
    """Run the nightly pipeline: ingest the raw logs and, on success, rank products from the merged event store."""
    tasks = _load_report_tasks(spark, data_dir, task_ids)
    warehouse = create_scratch_warehouse(spark)
    store = load_logs(warehouse, data_dir)
    return write_reports(
        TaskReports(tasks, store.read()), warehouse, ["area_top3_products"]
    )["area_top3_products"]


def _load_report_tasks(spark: SparkSession, data_dir: str, task_ids: TaskIds) -> Tasks:
    return load_tasks(dataset.table(spark, data_dir, "report_tasks"), task_ids)


def _build_task_reports(
    spark: SparkSession,
    data_dir: str,
    task_ids: TaskIds,
    goods: DataFrame | None = None,
) -> TaskReports:
    return TaskReports(
        _load_report_tasks(spark, data_dir, task_ids),
        dataset.events(spark, data_dir),
        goods,
    )


def _publish_report(spark: SparkSession, reports: TaskReports, name: str) -> DataFrame:
    return write_reports(reports, create_scratch_warehouse(spark), [name])[name]
