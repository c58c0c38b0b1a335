"""Reporting job: computes session, visitor, category and product reports for stored tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit

from footfall.operators import audience, commerce, sessions
from footfall.operators.tasks import Tasks
from footfall.runtime import cached, run_concurrently
from footfall.storage import schemas
from footfall.storage.database import Database
from footfall.storage.warehouse import Warehouse

_BY_TASK = ("task_id",)
_BY_SEGMENT = ("segment",)


class TaskReports:
    """Reports for a set of tasks. Each scans the events once for all tasks and reads only the columns it needs.

    Events are pre-aggregated before being fanned out to tasks, so overlapping tasks share that work.
    """

    def __init__(self, tasks: Tasks, events: DataFrame, goods: DataFrame | None = None):
        self.tasks = tasks
        self._events = tasks.segmented(events)
        self._goods = goods

    @cached_property
    def session_statistics(self) -> DataFrame:
        """Session statistics with one row per task, shared by both session reports."""
        # A session has at most one partial span per segment. Partitioning by sid avoids a shuffle after the fan-out.
        partial_spans = sessions.compute_session_spans(
            self._events, _BY_SEGMENT
        ).repartition("sid")
        spans = sessions.merge_partial_spans(
            self.tasks.per_task(partial_spans), _BY_TASK
        )
        return sessions.compute_session_stats(spans, self.tasks.valid.select("task_id"))

    def session_aggr_stat(self) -> DataFrame:
        return schemas.SESSION_SHARES.conform(self.session_statistics)

    def session_averages(self) -> DataFrame:
        return schemas.SESSION_AVERAGES.conform(self.session_statistics)

    def daily_new_users(self) -> DataFrame:
        return self.tasks.totals(
            audience.count_new_users(self._events, ["segment", "event_date"]),
            "event_date",
        )

    def province_uv(self) -> DataFrame:
        return self._visitors("province")

    def daily_browser_uv(self) -> DataFrame:
        return self._visitors("event_date", "b_n")

    def top5_categories(self) -> DataFrame:
        if self._goods is None:
            raise ValueError("the category report needs the goods catalogue")
        funnel = commerce.compute_category_funnel(
            self._events, self._goods, _BY_SEGMENT
        )
        return commerce.get_top_categories(
            self.tasks.totals(funnel, "category_id"), _BY_TASK
        )

    def area_top3_products(self) -> DataFrame:
        cart_counts = self.tasks.per_task(
            commerce.count_carts_by_city(self._events, _BY_SEGMENT)
        )
        return commerce.get_top_products(
            commerce.roll_up_city_carts(cart_counts, _BY_TASK), _BY_TASK
        )

    def _visitors(self, *keys: str) -> DataFrame:
        return (
            self.tasks.distinct(self._events, *keys, "uid")
            .groupBy("task_id", *keys)
            .agg(count("uid").alias("uv"))
        )


@dataclass(frozen=True)
class Report:
    """A report definition: its compute function, its output table, and the column summed for its control total."""

    compute: Callable[[TaskReports], DataFrame]
    table: schemas.TableSpec
    control_column: str | None


REPORTS = {
    "session_aggr_stat": Report(
        TaskReports.session_aggr_stat, schemas.SESSION_SHARES, "session_count"
    ),
    "session_averages": Report(
        TaskReports.session_averages, schemas.SESSION_AVERAGES, None
    ),
    "daily_new_users": Report(
        TaskReports.daily_new_users, schemas.DAILY_NEW_USERS, "new_users"
    ),
    "province_uv": Report(TaskReports.province_uv, schemas.PROVINCE_UV, "uv"),
    "daily_browser_uv": Report(
        TaskReports.daily_browser_uv, schemas.DAILY_BROWSER_UV, "uv"
    ),
    "top5_categories": Report(
        TaskReports.top5_categories, schemas.TOP_CATEGORIES, "click_count"
    ),
    "area_top3_products": Report(
        TaskReports.area_top3_products, schemas.AREA_TOP_PRODUCTS, "cart_count"
    ),
}


def write_reports(
    reports: TaskReports,
    sink: Warehouse | Database,
    report_names: Iterable[str] = tuple(REPORTS),
) -> dict[str, DataFrame]:
    """Overwrite the tasks' rows in each named report's table and return the rows as stored.

    Rows of other tasks are preserved, and an empty result deletes a task's existing rows. Each table is updated
    in a single commit. If any write fails the job fails; rerunning it completes the remaining writes.
    """
    task_ids = reports.tasks.ids()
    report_dfs = {name: REPORTS[name].compute(reports) for name in report_names}

    def write_report(name: str) -> DataFrame:
        table = sink.table(REPORTS[name].table)
        table.replace(report_dfs[name], task_ids)
        return table.read(task_ids)

    has_both_session_reports = {
        "session_aggr_stat",
        "session_averages",
    } <= report_dfs.keys()
    with (
        cached(reports.session_statistics)
        if has_both_session_reports
        else nullcontext()
    ):
        return dict(
            zip(
                report_dfs,
                run_concurrently(
                    sink.spark, *(partial(write_report, name) for name in report_dfs)
                ),
            )
        )


def record_invalid_tasks(tasks: Tasks, warehouse: Warehouse) -> None:
    """Upsert invalid tasks and their validation errors into the warehouse, removing tasks that are now valid."""
    table = warehouse.table(schemas.INVALID_TASKS)
    table.replace(
        table.read()
        .join(tasks.checked, "task_id", "left_anti")
        .unionByName(tasks.invalid)
    )


def compute_control_totals(
    tasks: Tasks, report_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the stored row count and control column sum per task and report, for reports with a control column."""
    control_columns = {
        name: REPORTS[name].control_column
        for name in report_dfs
        if REPORTS[name].control_column
    }
    expected_df = tasks.valid.select(
        "task_id",
        explode(lit(list(control_columns))).alias("report"),
        lit(None).cast("long").alias("figure"),
    )
    stored_dfs = (
        report_dfs[name].select(
            "task_id", lit(name).alias("report"), col(column).alias("figure")
        )
        for name, column in control_columns.items()
    )
    return (
        reduce(DataFrame.unionByName, stored_dfs, expected_df)
        .groupBy("task_id", "report")
        .agg(
            count("figure").alias("row_count"),
            coalesce(F.sum("figure"), lit(0)).alias("control_total"),
        )
    )
