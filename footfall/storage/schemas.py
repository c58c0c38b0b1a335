"""Schemas and write layouts for the tables maintained by the batch jobs."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.runtime import get_parallelism


class WriteLayout(Enum):
    """How rows are distributed across write tasks."""

    BALANCED = (
        "a small partition gets one file and a large one is split over many tasks"
    )
    FILE_PER_PARTITION = (
        "for summaries, whose partitions stay small however many events there are"
    )
    AS_GIVEN = "no shuffle, for bulky rows that their producer has already grouped"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and physical layout.

    `partition_by` is a non-null date or integer column; overwrites replace whole partitions.
    `sort_by` sorts the rows within each file, which enables data skipping for range filters.
    `compression` is a Parquet codec that overrides the session default.
    """

    name: str
    ddl: str
    partition_by: str | None = None
    layout: WriteLayout = WriteLayout.BALANCED
    sort_by: tuple[str, ...] = ()
    compression: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select exactly the table's columns, in schema order, and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the table schema, then repartition and sort it for writing."""
        partition_columns = [self.partition_by] if self.partition_by else []
        df = self.conform(df)
        if self.layout is WriteLayout.BALANCED:
            df = df.hint("rebalance", *partition_columns)
        elif self.layout is WriteLayout.FILE_PER_PARTITION:
            df = df.repartition(get_parallelism(df.sparkSession), *partition_columns)
        return (
            df.sortWithinPartitions(*partition_columns, *self.sort_by)
            if self.sort_by
            else df
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return self.conform(
            spark.range(1).selectExpr(
                *(f"NULL AS {name}" for name in self.schema.names)
            )
        ).limit(0)


EVENTS = TableSpec(
    "event_log",
    "access_time bigint, uid string, en string, ip string, sid string, b_n string, os_n string, kw string, "
    "gid string, country string, province string, city string, url string, referrer string, tt string, "
    "b_usa string, b_rst string, lang string, ct string, params map<string, string>, event_date date",
    partition_by="event_date",
    layout=WriteLayout.AS_GIVEN,
    sort_by=("access_time",),
    compression="zstd",
)
REJECTED_LINES = TableSpec(
    "rejected_lines", "log_day date, reject_reason string, line string", "log_day"
)
INVALID_TASKS = TableSpec("invalid_tasks", "task_id bigint, problem string")

DATE_DIMENSION = TableSpec(
    "dimension_date",
    "date_id bigint, cal_year int, season int, cal_month int, cal_week int, cal_day int, calendar date, "
    "date_type string",
)
LOCATION_DIMENSION = TableSpec(
    "dimension_location",
    "location_id bigint, country string, province string, city string",
)
FLOW_FACTS = TableSpec(
    "stats_location_flow",
    "date_id bigint, location_id bigint, nu bigint, uv bigint, pv bigint, sn bigint, bounces bigint, created date",
    partition_by="date_id",
    layout=WriteLayout.FILE_PER_PARTITION,
)


def _task_result_spec(name: str, ddl: str) -> TableSpec:
    return TableSpec(
        name,
        f"task_id bigint, {ddl}",
        partition_by="task_id",
        layout=WriteLayout.FILE_PER_PARTITION,
    )


SESSION_SHARES = _task_result_spec(
    "session_aggr_stat",
    "session_count bigint, time_1s_3s double, time_4s_6s double, time_7s_9s double, time_10s_30s double, "
    "time_30s_60s double, time_1m_3m double, time_3m_10m double, time_10m_30m double, time_30m double, "
    "step_1_3 double, step_4_6 double, step_7_9 double, step_10_30 double, step_30_60 double, step_60 double",
)
SESSION_AVERAGES = _task_result_spec(
    "session_averages", "session_count bigint, avg_duration_s double, avg_depth double"
)
DAILY_NEW_USERS = _task_result_spec(
    "daily_new_users", "event_date date, new_users bigint"
)
PROVINCE_UV = _task_result_spec("province_uv", "province string, uv bigint")
DAILY_BROWSER_UV = _task_result_spec(
    "daily_browser_uv", "event_date date, b_n string, uv bigint"
)
TOP_CATEGORIES = _task_result_spec(
    "top5_category",
    "category_id bigint, click_count bigint, cart_count bigint, order_count bigint, pay_count bigint",
)
AREA_TOP_PRODUCTS = _task_result_spec(
    "area_top3_product",
    "province string, product_id string, cart_count bigint, city_infos string",
)
